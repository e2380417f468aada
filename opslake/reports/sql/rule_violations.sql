SELECT table_name, row_id, rule_name, value FROM rule_outcomes WHERE ok IS NOT TRUE

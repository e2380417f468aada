SELECT account_id, account_name, market
FROM accounts
WHERE tier = 'ENTERPRISE' AND account_id IN (
    SELECT customer_account_id FROM mirrored WHERE severity = 'P1'
        AND status IN (FROM open_statuses)
)

SELECT incident_id, title, severity, status, opened_at, account_id, account_name
FROM mirrored JOIN accounts ON customer_account_id = account_id
WHERE status IN (FROM open_statuses) AND mirrored.market = 'ARDENMOOR' AND tier = 'ENTERPRISE'

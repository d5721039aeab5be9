SELECT id, CASE WHEN ipnr IN (SELECT value FROM site_rules WHERE kind = 'blocked_address') THEN 1 ELSE 0 END AS blocked
FROM request_log

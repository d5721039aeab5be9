SELECT l.ipnr, l.fqn, h.fqn AS current_fqn, count(*) AS cnt
FROM request_log l JOIN host_names h ON l.ipnr = h.ipnr
WHERE l.fqn IS DISTINCT FROM h.fqn
GROUP BY l.ipnr, l.fqn, h.fqn

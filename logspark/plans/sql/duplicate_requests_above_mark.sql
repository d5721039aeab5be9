SELECT t, ipnr, path, method, count(*) AS copies, min(id) AS min_id, max(id) AS max_id
FROM request_log GROUP BY t, ipnr, path, method HAVING count(*) >= 2

WITH spans AS (
  SELECT ipnr, t, count(*) OVER (PARTITION BY ipnr ORDER BY t RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS held
  FROM request_log
)
SELECT ipnr, count(*) AS hits, max(held) AS peak_hits, arg_min(t, (-held, t)) AS peak_start FROM spans GROUP BY ipnr

WITH changes AS (
  SELECT *, (lag(fqn) OVER client IS DISTINCT FROM fqn OR row_number() OVER client = 1)::INT AS changed
  FROM request_log WINDOW client AS (PARTITION BY ipnr ORDER BY t, id)
),
periods AS (SELECT *, sum(changed) OVER (PARTITION BY ipnr ORDER BY t, id) AS period FROM changes)
SELECT ipnr, period::BIGINT AS period, any_value(fqn) AS fqn, min(t) AS t_start, max(t) AS t_end, count(*) AS hits
FROM periods GROUP BY ipnr, period

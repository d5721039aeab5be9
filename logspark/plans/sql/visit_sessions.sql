WITH views AS (SELECT * FROM request_log WHERE robot = '' AND rogue = 0 AND requisite = 0
  AND agent IS NOT NULL
  AND agent NOT IN (SELECT value FROM site_rules WHERE kind = 'own_agent')
  AND NOT EXISTS (SELECT 1 FROM site_rules r WHERE r.kind = 'hidden_prefix'
                  AND starts_with(translate(path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                  translate(r.value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')))),
begun AS (
  SELECT *, t - lag(t) OVER client > 1800 IS NOT FALSE AS begins FROM views WINDOW client AS (PARTITION BY ipnr ORDER BY t, id)
),
visits AS (SELECT *, sum(begins::INT) OVER (PARTITION BY ipnr ORDER BY t, id) AS visit FROM begun)
SELECT ipnr, min(t) AS t_start, max(t) AS t_end, count(*) AS hits, count(DISTINCT path) AS pages,
  first(path ORDER BY t, id) AS entry_path, last(path ORDER BY t, id) AS exit_path, first(referrer ORDER BY t, id) AS referrer
FROM visits GROUP BY ipnr, visit

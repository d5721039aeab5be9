WITH views AS (SELECT * FROM request_log WHERE robot = '' AND rogue = 0 AND requisite = 0
  AND agent IS NOT NULL
  AND agent NOT IN (SELECT value FROM site_rules WHERE kind = 'own_agent')
  AND NOT EXISTS (SELECT 1 FROM site_rules r WHERE r.kind = 'hidden_prefix'
                  AND starts_with(translate(path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                  translate(r.value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')))),
begun AS (
  SELECT *, t - lag(t) OVER client > 1800 IS NOT FALSE AS begins FROM views WINDOW client AS (PARTITION BY ipnr ORDER BY t, id)
),
visits AS (SELECT *, sum(begins::INT) OVER (PARTITION BY ipnr ORDER BY t, id) AS visit FROM begun),
following AS (SELECT path, lead(path) OVER (PARTITION BY ipnr, visit ORDER BY t, id) AS next_path FROM visits),
counts AS (SELECT path, next_path, count(*) AS cnt FROM following WHERE path <> next_path GROUP BY ALL)
SELECT path, (row_number() OVER (PARTITION BY path ORDER BY cnt DESC, next_path))::INT AS place, next_path, cnt,
  cnt / sum(cnt) OVER (PARTITION BY path) AS share
FROM counts QUALIFY place <= 5

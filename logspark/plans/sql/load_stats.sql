WITH p AS (
  SELECT file, line_no, value, regexp_matches(value, '^(\d\d\d\d)-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d) (\d+\.\d+\.\d+\.\d+) "(\w+) (.*) (HTTP/\d\.\d)" (\d+) (\d+) "([^"]*)" "([^"]*)"') AS ok, regexp_extract(value, '^(\d\d\d\d)-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d) (\d+\.\d+\.\d+\.\d+) "(\w+) (.*) (HTTP/\d\.\d)" (\d+) (\d+) "([^"]*)" "([^"]*)"', ['y', 'mon', 'd', 'h', 'mi', 's', 'addr', 'method', 'path', 'protocol', 'status', 'size', 'referrer', 'agent']) AS r
  FROM archive_lines),
f AS (
  SELECT file, line_no, value, ok, r, r.addr AS ipnr, r.method AS method, r.path AS path, r.protocol AS protocol,
         try_cast(r.status AS INTEGER) AS status, try_cast(r.size AS BIGINT) AS size, r.referrer AS referrer, r.agent AS agent,
         try_cast(r.y AS INTEGER) AS y, try_cast(r.mon AS INTEGER) AS mo, try_cast(r.d AS INTEGER) AS d,
         try_cast(r.h AS INTEGER) AS h, try_cast(r.mi AS INTEGER) AS mi, try_cast(r.s AS INTEGER) AS s
  FROM p),
q AS (
  SELECT *, CASE WHEN ok AND h < 24 AND mi < 60 AND s < 60
      AND try_cast(printf('%04d-%02d-%02d', y, mo, d) AS DATE) IS NOT NULL
      AND month(try_cast(printf('%04d-%02d-%02d', y, mo, d) AS DATE)) = mo
    THEN epoch(try_cast(printf('%04d-%02d-%02d', y, mo, d) AS DATE))::BIGINT + h * 3600 + mi * 60 + s END AS t
  FROM f),
e AS (SELECT file, line_no, t, ipnr, path, CASE method WHEN 'GET' THEN 'G' WHEN 'POST' THEN 'P' WHEN 'HEAD' THEN 'H' WHEN 'PUT' THEN 'p' WHEN 'OPTIONS' THEN 'O' END AS method FROM q WHERE t IS NOT NULL AND method IN ('GET', 'POST', 'HEAD', 'PUT', 'OPTIONS')),
m AS (SELECT max(t) AS mark FROM request_log),
ok AS (SELECT e.*, EXISTS (SELECT 1 FROM request_log r WHERE r.t = e.t AND r.ipnr = e.ipnr AND r.path = e.path AND r.method = e.method) AS stored,
              row_number() OVER (PARTITION BY e.t, e.ipnr, e.path, e.method ORDER BY e.file, e.line_no) AS rn
       FROM e WHERE e.t <= (SELECT mark FROM m)),
kept AS (SELECT file, line_no, t, ipnr FROM e WHERE (SELECT mark FROM m) IS NULL OR e.t > (SELECT mark FROM m)
         UNION ALL SELECT file, line_no, t, ipnr FROM ok WHERE NOT stored AND rn = 1),
kg AS (SELECT k.*, (SELECT count(*) FROM geo_ranges g WHERE (CASE WHEN regexp_full_match(k.ipnr, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')
       AND try_cast(split_part(k.ipnr, '.', 1) AS BIGINT) <= 255 AND try_cast(split_part(k.ipnr, '.', 2) AS BIGINT) <= 255
       AND try_cast(split_part(k.ipnr, '.', 3) AS BIGINT) <= 255 AND try_cast(split_part(k.ipnr, '.', 4) AS BIGINT) <= 255
     THEN try_cast(split_part(k.ipnr, '.', 1) AS BIGINT) * 16777216 + try_cast(split_part(k.ipnr, '.', 2) AS BIGINT) * 65536
        + try_cast(split_part(k.ipnr, '.', 3) AS BIGINT) * 256 + try_cast(split_part(k.ipnr, '.', 4) AS BIGINT) END) BETWEEN g.ip_lo AND g.ip_hi) AS hits FROM kept k)
SELECT (SELECT count(*) FROM archive_lines) AS lines,
       (SELECT count(*) FROM q WHERE t IS NOT NULL) AS parsed,
       (SELECT count(*) FROM q WHERE t IS NOT NULL AND method NOT IN ('GET', 'POST', 'HEAD', 'PUT', 'OPTIONS')) AS unknown_method,
       (SELECT count(*) FROM ok WHERE stored) AS stored_skipped,
       (SELECT count(*) FROM ok WHERE NOT stored AND rn > 1) AS repeat_skipped,
       (SELECT count(*) FROM kept) AS kept,
       (SELECT count(*) FROM kept WHERE t <= (SELECT mark FROM m)) AS late_rows,
       (SELECT count(*) FROM kg WHERE hits = 0) AS geo_misses,
       (SELECT count(*) FROM kg WHERE hits > 0) AS rows_loaded,
       (SELECT count(DISTINCT ipnr) FROM kept) AS addresses,
       (SELECT count(DISTINCT ipnr) FROM kept WHERE ipnr IN (SELECT ipnr FROM host_names)) AS host_hits

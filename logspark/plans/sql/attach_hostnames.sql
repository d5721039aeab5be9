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
  FROM f)
SELECT q.file, q.line_no, q.ipnr, coalesce(h.fqn, 'NXDOMAIN') AS fqn FROM q LEFT JOIN host_names h ON q.ipnr = h.ipnr WHERE q.t IS NOT NULL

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
e AS (SELECT file, line_no, t, ipnr, path, CASE method WHEN 'GET' THEN 'G' WHEN 'POST' THEN 'P' WHEN 'HEAD' THEN 'H' WHEN 'PUT' THEN 'p' WHEN 'OPTIONS' THEN 'O' END AS method, status, size, referrer, agent FROM q
      WHERE t IS NOT NULL AND method IN ('GET', 'POST', 'HEAD', 'PUT', 'OPTIONS')),
m AS (SELECT max(t) AS mark, max(id) AS max_id FROM request_log),
old AS (
  SELECT e.*, row_number() OVER (PARTITION BY e.t, e.ipnr, e.path, e.method ORDER BY e.file, e.line_no) AS rn
  FROM e WHERE e.t <= (SELECT mark FROM m)
    AND NOT EXISTS (SELECT 1 FROM request_log r WHERE r.t = e.t AND r.ipnr = e.ipnr AND r.path = e.path AND r.method = e.method)),
kept AS (
  SELECT * FROM e WHERE (SELECT mark FROM m) IS NULL OR e.t > (SELECT mark FROM m)
  UNION ALL
  SELECT * EXCLUDE (rn) FROM old WHERE rn = 1),
named AS (SELECT k.*, coalesce(h.fqn, 'NXDOMAIN') AS fqn FROM kept k LEFT JOIN host_names h ON k.ipnr = h.ipnr),
c AS (SELECT l.*, coalesce(
    (SELECT min(coalesce(r.label, r.value)) FROM site_rules r WHERE r.kind = 'robot_host' AND r.value = l.fqn),
    (SELECT min(coalesce(r.label, r.value)) FROM site_rules r WHERE r.kind = 'robot_referrer' AND r.value = l.referrer),
    (SELECT min(coalesce(r.label, r.value)) FROM site_rules r WHERE r.kind = 'robot_agent' AND contains(l.agent, r.value)),
    '') AS robot,
             CASE WHEN (regexp_matches(path, '/[Ff]?ckeditor|/typo3/|/wp-|/Cms_Wysiwyg/|/editor.*/editor/')
   OR regexp_matches(path, '^/(wordpress|scripts|plugins|assets|assetmanager|editor|kcfinder)/')
   OR regexp_matches(path, '^(/joomla|/index\.php|/admin|/xmlrpc.php|/tiki)')
   OR regexp_matches(path, '^/(license|www\.sql|web\.sql|users|upload|temp|sql|site|home|mysql|dbase|dump|data|dbdump|dbadmin|backup|db)\.')
   OR regexp_full_match(path, '/cleaner[^.]*\.sh')
   OR regexp_matches(path, '(/xmlrpc|/magmi.ini|/local\.xml|/downloader/|/sftp-config\.json)$')
   OR path IN ('/user', '/wp/')
   OR octet_length(encode(path)) > 500) OR (coalesce(referrer, '') IN (SELECT value FROM site_rules WHERE kind = 'spam_referrer')
   OR EXISTS (SELECT 1 FROM site_rules r WHERE r.kind = 'spam_referrer_prefix' AND starts_with(coalesce(referrer, ''), r.value))
   OR (path = '/' AND referrer IN (SELECT value FROM site_rules WHERE kind = 'spam_root_referrer'))
   OR (path IN (SELECT value FROM site_rules WHERE kind = 'spam_bare_host_path') AND regexp_full_match(referrer, 'https?://[^/]+/'))
   OR ipnr IN (SELECT value FROM site_rules WHERE kind = 'blocked_address')) THEN 1 ELSE 0 END AS rogue,
             CASE WHEN (regexp_matches(path, '/favicon.ico$') OR path = '/robots.txt'
   OR regexp_matches(path, '\.(png|css|jpg|woff|js|gif|php|pdf|ttf)$')
   OR path IN (SELECT value FROM site_rules WHERE kind = 'asset_url')) THEN 1 ELSE 0 END AS requisite,
             CASE WHEN regexp_full_match(ipnr, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')
       AND try_cast(split_part(ipnr, '.', 1) AS BIGINT) <= 255 AND try_cast(split_part(ipnr, '.', 2) AS BIGINT) <= 255
       AND try_cast(split_part(ipnr, '.', 3) AS BIGINT) <= 255 AND try_cast(split_part(ipnr, '.', 4) AS BIGINT) <= 255
     THEN try_cast(split_part(ipnr, '.', 1) AS BIGINT) * 16777216 + try_cast(split_part(ipnr, '.', 2) AS BIGINT) * 65536
        + try_cast(split_part(ipnr, '.', 3) AS BIGINT) * 256 + try_cast(split_part(ipnr, '.', 4) AS BIGINT) END AS n
      FROM named l)
SELECT (SELECT coalesce(max_id, 0) FROM m) + row_number() OVER (ORDER BY c.t, c.file, c.line_no) AS id,
       c.t, c.method, c.path, c.status, c.referrer, c.requisite, c.rogue, c.robot, g.country_code AS gip_country,
       g.city AS gip_city, c.ipnr, c.fqn, c.agent, c.size,
       (SELECT coalesce(max(load_id), 0) + 1 FROM load_history) AS load_id
FROM c JOIN geo_ranges g ON c.n BETWEEN g.ip_lo AND g.ip_hi

WITH newest AS (
  SELECT * FROM request_log
  WHERE robot = '' AND rogue = 0 AND requisite = 0
    AND NOT EXISTS (SELECT 1 FROM site_rules r WHERE r.kind = 'excluded_substring'
        AND contains(translate(path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     translate(r.value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')))
  ORDER BY t DESC, id DESC LIMIT 10000)
SELECT id, strftime(make_timestamp(t * 1000000), '%Y-%m-%d %H:%M:%S') AS dt, path, CASE
    WHEN fqn IN ('SERVFAIL', 'NXDOMAIN', 'NOERROR') THEN ipnr
    WHEN regexp_matches(fqn, '\.([^.]+)\.([^.]+)\.$')
      THEN regexp_extract(fqn, '\.([^.]+)\.([^.]+)\.$', 1) || '.' || regexp_extract(fqn, '\.([^.]+)\.([^.]+)\.$', 2)
    ELSE fqn
  END AS host, g.country_code3, g.city
FROM (SELECT *, CASE WHEN regexp_full_match(ipnr, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')
       AND try_cast(split_part(ipnr, '.', 1) AS BIGINT) <= 255 AND try_cast(split_part(ipnr, '.', 2) AS BIGINT) <= 255
       AND try_cast(split_part(ipnr, '.', 3) AS BIGINT) <= 255 AND try_cast(split_part(ipnr, '.', 4) AS BIGINT) <= 255
     THEN try_cast(split_part(ipnr, '.', 1) AS BIGINT) * 16777216 + try_cast(split_part(ipnr, '.', 2) AS BIGINT) * 65536
        + try_cast(split_part(ipnr, '.', 3) AS BIGINT) * 256 + try_cast(split_part(ipnr, '.', 4) AS BIGINT) END AS n FROM newest) l JOIN geo_ranges g ON l.n BETWEEN g.ip_lo AND g.ip_hi
WHERE g.country_code3 = 'CHE'
  AND (CASE
    WHEN fqn IN ('SERVFAIL', 'NXDOMAIN', 'NOERROR') THEN ipnr
    WHEN regexp_matches(fqn, '\.([^.]+)\.([^.]+)\.$')
      THEN regexp_extract(fqn, '\.([^.]+)\.([^.]+)\.$', 1) || '.' || regexp_extract(fqn, '\.([^.]+)\.([^.]+)\.$', 2)
    ELSE fqn
  END) NOT IN (SELECT value FROM site_rules WHERE kind = 'ignored_isp')

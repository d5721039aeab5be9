SELECT id, t, strftime(make_timestamp(t * 1000000), '%Y-%m-%d %H:%M:%S') AS tm, path, CASE
    WHEN fqn IN ('SERVFAIL', 'NXDOMAIN', 'NOERROR') THEN ipnr
    WHEN regexp_matches(fqn, '\.([^.]+)\.([^.]+)\.$')
      THEN regexp_extract(fqn, '\.([^.]+)\.([^.]+)\.$', 1) || '.' || regexp_extract(fqn, '\.([^.]+)\.([^.]+)\.$', 2)
    ELSE fqn
  END AS host, gip_country, gip_city, referrer
FROM request_log WHERE robot = '' AND rogue = 0 AND requisite = 0
  AND agent IS NOT NULL
  AND agent NOT IN (SELECT value FROM site_rules WHERE kind = 'own_agent')
  AND NOT EXISTS (SELECT 1 FROM site_rules r WHERE r.kind = 'hidden_prefix'
                  AND starts_with(translate(path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                  translate(r.value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))) AND t > (SELECT coalesce(max(max_t_at_load_start), -9223372036854775808) FROM load_history) AND fqn ILIKE '%kabelnetz%'

SELECT ipnr, gip_country, gip_city, fqn, substr(CASE
    WHEN strpos(rtrim(fqn, '.'), '.') = 0 THEN fqn
    WHEN split_part(rtrim(fqn, '.'), '.', -1) IN ('tr', 'br', 'uk', 'cn')
      THEN array_to_string(list_slice(string_split(rtrim(fqn, '.'), '.'), -3, -1), '.')
    ELSE array_to_string(list_slice(string_split(rtrim(fqn, '.'), '.'), -2, -1), '.')
  END, 1, 30) AS host,
       count(*) AS cnt, min(path) AS min_path, max(path) AS max_path
FROM request_log
WHERE t > 1713920400 - 86400 * 90 AND robot = '' AND rogue = 0 AND requisite = 0
  AND agent IS NOT NULL
  AND agent NOT IN (SELECT value FROM site_rules WHERE kind = 'own_agent')
  AND NOT EXISTS (SELECT 1 FROM site_rules r WHERE r.kind = 'hidden_prefix'
                  AND starts_with(translate(path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                  translate(r.value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')))
GROUP BY ipnr, gip_country, gip_city, fqn

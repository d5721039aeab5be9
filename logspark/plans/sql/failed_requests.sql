SELECT status, path, referrer, count(*) AS cnt
FROM request_log
WHERE t > 1713920400 - 86400 * 90 AND robot = '' AND rogue = 0 AND requisite = 0
  AND agent IS NOT NULL
  AND agent NOT IN (SELECT value FROM site_rules WHERE kind = 'own_agent')
  AND NOT EXISTS (SELECT 1 FROM site_rules r WHERE r.kind = 'hidden_prefix'
                  AND starts_with(translate(path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                  translate(r.value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))) AND status NOT IN (200, 304)
GROUP BY status, path, referrer

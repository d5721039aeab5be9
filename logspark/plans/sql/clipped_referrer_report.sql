SELECT referrer, substr(referrer, 1, 90) AS referrer_clip, count(*) AS cnt,
       substr(min(path), 1, 70) AS path_min_clip, substr(max(path), 1, 70) AS path_max_clip
FROM request_log
WHERE t > 1713920400 - 86400 * 90 AND robot = '' AND rogue = 0 AND requisite = 0
  AND agent IS NOT NULL
  AND agent NOT IN (SELECT value FROM site_rules WHERE kind = 'own_agent')
  AND NOT EXISTS (SELECT 1 FROM site_rules r WHERE r.kind = 'hidden_prefix'
                  AND starts_with(translate(path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                  translate(r.value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))) AND referrer IS NOT NULL AND referrer NOT IN ('-', '(null)')
  AND NOT EXISTS (SELECT 1 FROM site_rules r WHERE r.kind = 'internal_referrer_prefix'
                  AND starts_with(translate(referrer, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                  translate(r.value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')))
GROUP BY referrer

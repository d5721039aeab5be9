SELECT id, referrer FROM request_log WHERE referrer IS NOT NULL AND referrer NOT IN ('-', '(null)')
  AND NOT EXISTS (SELECT 1 FROM site_rules r WHERE r.kind = 'internal_referrer_prefix'
                  AND starts_with(translate(referrer, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                  translate(r.value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')))

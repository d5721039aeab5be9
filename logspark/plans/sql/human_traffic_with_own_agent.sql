SELECT id FROM request_log WHERE robot = '' AND rogue = 0 AND requisite = 0

  AND NOT EXISTS (SELECT 1 FROM site_rules r WHERE r.kind = 'hidden_prefix'
                  AND starts_with(translate(path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                  translate(r.value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')))

SELECT * FROM (
  SELECT id, requisite, CASE WHEN (regexp_matches(path, '/favicon.ico$') OR path = '/robots.txt'
   OR regexp_matches(path, '\.(png|css|jpg|woff|js|gif|php|pdf|ttf)$')
   OR path IN (SELECT value FROM site_rules WHERE kind = 'asset_url')) THEN 1 ELSE 0 END AS new_requisite,
         rogue, CASE WHEN (regexp_matches(path, '/[Ff]?ckeditor|/typo3/|/wp-|/Cms_Wysiwyg/|/editor.*/editor/')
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
   OR ipnr IN (SELECT value FROM site_rules WHERE kind = 'blocked_address')) THEN 1 ELSE 0 END AS new_rogue,
         robot, coalesce(
    (SELECT min(coalesce(r.label, r.value)) FROM site_rules r WHERE r.kind = 'robot_host' AND r.value = l.fqn),
    (SELECT min(coalesce(r.label, r.value)) FROM site_rules r WHERE r.kind = 'robot_referrer' AND r.value = l.referrer),
    (SELECT min(coalesce(r.label, r.value)) FROM site_rules r WHERE r.kind = 'robot_agent' AND contains(l.agent, r.value)),
    '') AS new_robot
  FROM request_log l)
WHERE requisite IS DISTINCT FROM new_requisite OR rogue IS DISTINCT FROM new_rogue OR robot IS DISTINCT FROM new_robot

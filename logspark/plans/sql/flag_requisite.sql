SELECT id, CASE WHEN (regexp_matches(path, '/favicon.ico$') OR path = '/robots.txt'
   OR regexp_matches(path, '\.(png|css|jpg|woff|js|gif|php|pdf|ttf)$')
   OR path IN (SELECT value FROM site_rules WHERE kind = 'asset_url')) THEN 1 ELSE 0 END AS requisite FROM request_log

SELECT id, CASE WHEN (regexp_matches(path, '/[Ff]?ckeditor|/typo3/|/wp-|/Cms_Wysiwyg/|/editor.*/editor/')
   OR regexp_matches(path, '^/(wordpress|scripts|plugins|assets|assetmanager|editor|kcfinder)/')
   OR regexp_matches(path, '^(/joomla|/index\.php|/admin|/xmlrpc.php|/tiki)')
   OR regexp_matches(path, '^/(license|www\.sql|web\.sql|users|upload|temp|sql|site|home|mysql|dbase|dump|data|dbdump|dbadmin|backup|db)\.')
   OR regexp_full_match(path, '/cleaner[^.]*\.sh')
   OR regexp_matches(path, '(/xmlrpc|/magmi.ini|/local\.xml|/downloader/|/sftp-config\.json)$')
   OR path IN ('/user', '/wp/')
   OR octet_length(encode(path)) > 500) THEN 1 ELSE 0 END AS probe FROM request_log

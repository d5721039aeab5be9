SELECT id, CASE WHEN (path = '/' AND referrer IN (SELECT value FROM site_rules WHERE kind = 'spam_root_referrer'))
         OR (path IN (SELECT value FROM site_rules WHERE kind = 'spam_bare_host_path') AND regexp_full_match(referrer, 'https?://[^/]+/'))
       THEN 1 ELSE 0 END AS spam_pair
FROM request_log

SELECT id, CASE WHEN coalesce(referrer, '') IN (SELECT value FROM site_rules WHERE kind = 'spam_referrer')
         OR EXISTS (SELECT 1 FROM site_rules r WHERE r.kind = 'spam_referrer_prefix' AND starts_with(coalesce(referrer, ''), r.value))
       THEN 1 ELSE 0 END AS spam
FROM request_log

SELECT id, t, method, path, status, referrer, CASE WHEN path IN ('/favicon.ico', '/robots.txt')
       OR regexp_matches(path, '\.(css|png|jpg|woff|js|gif|php|svg|pdf|ttf)$', 'i') THEN 1 ELSE 0 END AS requisite, rogue, robot, ipnr, agent, size FROM legacy_log

SELECT id, t, method, path, status, referrer, requisite, rogue, robot, '??' AS gip_country,
       '??????????????????' AS gip_city, ipnr, fqn, agent, size, load_id FROM request_log

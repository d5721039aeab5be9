SELECT id, t, strftime(make_timestamp(t * 1000000), '%Y-%m-%d %H:%M:%S') AS dttm, method, path, status, referrer, requisite, rogue, robot, gip_country, gip_city,
       ipnr, fqn, agent, size, load_id FROM request_log WHERE id = 1

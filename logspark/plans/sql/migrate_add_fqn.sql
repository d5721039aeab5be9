SELECT l.id, l.t, l.method, l.path, l.status, l.referrer, l.rogue, l.robot, l.ipnr, h.fqn, l.agent, l.size
FROM legacy_log l JOIN host_names h ON l.ipnr = h.ipnr

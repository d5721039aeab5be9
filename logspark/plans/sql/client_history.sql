SELECT id, t, method, status, rogue, robot, path, referrer,
       (SELECT arg_min(agent, (t, id)) FROM request_log WHERE ipnr = '198.51.100.23' AND t > (SELECT coalesce(max(max_t_at_load_start), -9223372036854775808) FROM load_history)) AS first_agent
FROM request_log WHERE ipnr = '198.51.100.23' AND t > (SELECT coalesce(max(max_t_at_load_start), -9223372036854775808) FROM load_history)

SELECT id, coalesce(
    (SELECT min(coalesce(r.label, r.value)) FROM site_rules r WHERE r.kind = 'robot_host' AND r.value = l.fqn),
    (SELECT min(coalesce(r.label, r.value)) FROM site_rules r WHERE r.kind = 'robot_referrer' AND r.value = l.referrer),
    (SELECT min(coalesce(r.label, r.value)) FROM site_rules r WHERE r.kind = 'robot_agent' AND contains(l.agent, r.value)),
    '') AS robot FROM request_log l

SELECT ipnr, substr(CASE
    WHEN strpos(rtrim(arg_max(fqn, (t, id)), '.'), '.') = 0 THEN arg_max(fqn, (t, id))
    WHEN split_part(rtrim(arg_max(fqn, (t, id)), '.'), '.', -1) IN ('tr', 'br', 'uk', 'cn')
      THEN array_to_string(list_slice(string_split(rtrim(arg_max(fqn, (t, id)), '.'), '.'), -3, -1), '.')
    ELSE array_to_string(list_slice(string_split(rtrim(arg_max(fqn, (t, id)), '.'), '.'), -2, -1), '.')
  END, 1, 30) AS host, count(*) AS cnt, count(DISTINCT path) AS paths,
       min(t) AS first_t, max(t) AS last_t
FROM request_log WHERE rogue = 1 GROUP BY ipnr

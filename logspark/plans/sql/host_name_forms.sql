SELECT ipnr, fqn, CASE
    WHEN fqn IN ('SERVFAIL', 'NXDOMAIN', 'NOERROR') THEN ipnr
    WHEN regexp_matches(fqn, '\.([^.]+)\.([^.]+)\.$')
      THEN regexp_extract(fqn, '\.([^.]+)\.([^.]+)\.$', 1) || '.' || regexp_extract(fqn, '\.([^.]+)\.([^.]+)\.$', 2)
    ELSE fqn
  END AS short_host, substr(CASE
    WHEN strpos(rtrim(fqn, '.'), '.') = 0 THEN fqn
    WHEN split_part(rtrim(fqn, '.'), '.', -1) IN ('tr', 'br', 'uk', 'cn')
      THEN array_to_string(list_slice(string_split(rtrim(fqn, '.'), '.'), -3, -1), '.')
    ELSE array_to_string(list_slice(string_split(rtrim(fqn, '.'), '.'), -2, -1), '.')
  END, 1, 30) AS host_domain FROM host_names

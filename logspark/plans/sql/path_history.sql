SELECT id, t, method, status, rogue, CASE WHEN robot <> '' THEN 'b' ELSE robot END AS robot,
       gip_country, gip_city, ipnr, substr(CASE
    WHEN strpos(rtrim(fqn, '.'), '.') = 0 THEN fqn
    WHEN split_part(rtrim(fqn, '.'), '.', -1) IN ('tr', 'br', 'uk', 'cn')
      THEN array_to_string(list_slice(string_split(rtrim(fqn, '.'), '.'), -3, -1), '.')
    ELSE array_to_string(list_slice(string_split(rtrim(fqn, '.'), '.'), -2, -1), '.')
  END, 1, 30) AS host, referrer, agent
FROM request_log WHERE path = '/wp-login.php' AND t > 1713920400 - 86400 * 90

SELECT id, CASE WHEN regexp_full_match(trim(t, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?')
     THEN try_cast(regexp_extract(trim(t, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+') AS BIGINT) END AS t, method, path, status, referrer, rogue, robot, ipnr, agent, CASE WHEN regexp_full_match(trim(size, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+(\.[0-9]*)?')
     THEN try_cast(regexp_extract(trim(size, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?[0-9]+') AS BIGINT) END AS size FROM legacy_log

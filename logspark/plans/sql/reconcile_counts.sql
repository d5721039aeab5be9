SELECT (SELECT count(*) FROM legacy_log) AS rows_before,
       (SELECT count(*) FROM legacy_log l JOIN host_names h ON l.ipnr = h.ipnr) AS rows_after,
       (SELECT count(*) FROM legacy_log) - (SELECT count(*) FROM legacy_log l JOIN host_names h ON l.ipnr = h.ipnr) AS lost

SELECT max(t) AS t, strftime(make_timestamp(max(t) * 1000000), '%Y-%m-%d %H:%M:%S') AS newest FROM request_log

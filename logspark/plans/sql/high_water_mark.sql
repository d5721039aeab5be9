SELECT max(t) AS mark FROM request_log

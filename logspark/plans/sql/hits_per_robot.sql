SELECT robot, count(*) AS cnt
FROM request_log
WHERE t > 1713920400 - 86400 * 90 AND robot <> ''
GROUP BY robot

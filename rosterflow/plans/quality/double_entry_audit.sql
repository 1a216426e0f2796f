SELECT 'login_log' AS table_name, min(id) AS first_id, max(id) AS last_id, count(*) AS copies
FROM login_log GROUP BY uid, user_login, login_time, login_result, ip HAVING count(*) > 1
UNION ALL
SELECT 'user_points', min(id), max(id), count(*)
FROM user_points p GROUP BY user_id, transaction_date, p.user_points, points_status, points_flag, module_id
HAVING count(*) > 1

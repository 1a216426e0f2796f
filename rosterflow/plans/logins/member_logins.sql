-- Dated, successful logins of existing accounts.
SELECT id, uid AS user_id, login_time, login_time::DATE AS login_day, ip
FROM login_log
WHERE login_result = 1 AND login_time IS NOT NULL AND uid IN (SELECT id FROM users)

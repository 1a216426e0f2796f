-- uses: failed_attempts
SELECT s.id, s.uid, s.ip, s.login_time, count(*) AS recent_failures, min(f.login_time) AS first_failure_at
FROM login_log s JOIN failed_attempts f
  ON f.ip = s.ip AND f.login_time >= s.login_time - INTERVAL 600 SECOND AND f.login_time < s.login_time
WHERE s.login_result = 1 AND s.ip <> ''
GROUP BY ALL HAVING count(*) >= 3

-- uses: failed_attempts
WITH named AS (
    SELECT id, coalesce(lower(trim(user_login, ' ')), '') AS login_name, login_time, ip
    FROM failed_attempts WHERE login_time IS NOT NULL
), gaps AS (
    SELECT *, lag(login_time) OVER (PARTITION BY login_name ORDER BY login_time, id) AS before FROM named
), bursts AS (
    SELECT *, count(*) FILTER (login_time > before + INTERVAL 300 SECOND)
              OVER (PARTITION BY login_name ORDER BY login_time, id) AS burst
    FROM gaps
)
SELECT login_name, min(login_time) AS started_at, max(login_time) AS ended_at, count(*) AS failures,
       count(DISTINCT nullif(ip, '')) AS ip_count
FROM bursts GROUP BY login_name, burst HAVING count(*) >= 5

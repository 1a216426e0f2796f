-- uses: member_logins
WITH days AS (
    SELECT login_time::DATE AS login_day, count(*) AS attempts, count(*) FILTER (login_result = 1) AS successes
    FROM login_log WHERE login_time IS NOT NULL GROUP BY 1
), firsts AS (SELECT min(login_day) AS login_day FROM member_logins GROUP BY user_id)
SELECT *, attempts - successes AS failures,
       (SELECT count(DISTINCT user_id) FROM member_logins m WHERE m.login_day = days.login_day) AS members,
       (SELECT count(*) FROM firsts WHERE firsts.login_day = days.login_day) AS first_time_members
FROM days

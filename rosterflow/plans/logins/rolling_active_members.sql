-- uses: member_logins
WITH days AS (
    SELECT unnest(generate_series(min(login_day), max(login_day), INTERVAL 1 DAY))::DATE AS day FROM member_logins
)
SELECT day AS login_day,
       count(DISTINCT user_id) FILTER (m.login_day = day) AS active_1d,
       count(DISTINCT user_id) FILTER (m.login_day > day - 7) AS active_7d,
       count(DISTINCT user_id) AS active_28d,
       active_1d / nullif(active_28d, 0) AS stickiness
FROM days LEFT JOIN member_logins m ON m.login_day BETWEEN day - 27 AND day
GROUP BY day

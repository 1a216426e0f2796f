-- uses: member_logins
WITH weeks AS (SELECT DISTINCT user_id, date_trunc('week', login_day)::DATE AS monday FROM member_logins),
starts AS (SELECT w.* FROM weeks w ANTI JOIN weeks p ON p.user_id = w.user_id AND p.monday = w.monday - 7),
streaks AS (
    SELECT w.user_id, s.monday AS first_monday, count(*) AS length
    FROM weeks w ASOF JOIN starts s ON s.user_id = w.user_id AND w.monday >= s.monday GROUP BY ALL
)
SELECT user_id, sum(length)::INT AS active_weeks, max(length)::INT AS longest_weeks,
       first(first_monday ORDER BY length DESC, first_monday) AS longest_start,
       last(length ORDER BY first_monday)::INT AS latest_weeks
FROM streaks GROUP BY user_id

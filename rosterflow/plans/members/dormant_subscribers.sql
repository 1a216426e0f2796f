-- uses: subscription_terms, member_logins
WITH live AS (
    SELECT user_id, min(started_at) AS subscribed_since FROM subscription_terms WHERE ended_at IS NULL GROUP BY 1
), seen AS (
    SELECT user_id, max(login_time) AS last_login FROM member_logins WHERE login_day < DATE '2025-07-01' GROUP BY 1
)
SELECT user_id, coalesce(lower(user_email), '') AS email, subscribed_since, last_login,
       (DATE '2025-07-01' - last_login::DATE)::INT AS idle_days
FROM live JOIN users ON id = user_id LEFT JOIN seen USING (user_id)
WHERE coalesce(last_login < TIMESTAMP '2025-07-01' - INTERVAL 60 DAY, true)

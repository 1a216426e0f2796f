-- uses: subscription_terms, member_logins
WITH a AS (
    SELECT u.id, user_registered,
           (SELECT min(started_at) FROM subscription_terms
            WHERE user_id = u.id AND started_at >= user_registered) AS began
    FROM users u WHERE user_registered IS NOT NULL
), b AS (
    SELECT *, (SELECT min(login_time) FROM member_logins WHERE user_id = a.id AND login_time >= began) AS came FROM a
), c AS (
    SELECT *, EXISTS (
        FROM user_points WHERE user_id = b.id AND points_flag = 'redeemed' AND module_id IS NOT NULL
                           AND make_timestamp(transaction_date * 1000000) >= came
    ) AS has_unlocked
    FROM b
)
SELECT date_trunc('month', user_registered)::DATE AS cohort, count(*) AS registered, count(began) AS subscribed,
       count(came) AS logged_in, count(*) FILTER (has_unlocked) AS unlocked
FROM c GROUP BY 1

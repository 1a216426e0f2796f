-- uses: subscription_combinations
SELECT user_id, email, min(name) AS name, post_id, post_date, post_status, min(coalesce(period, '')) AS period, paid,
       count(*) AS weight
FROM subscription_combinations GROUP BY ALL

-- uses: subscription_terms
WITH terms AS (
    SELECT user_id, date_trunc('month', started_at) AS first_month, date_trunc('month', ended_at) AS last_month,
           min(first_month) OVER (PARTITION BY user_id) AS joined, max(first_month) OVER () AS horizon
    FROM subscription_terms WHERE user_id IS NOT NULL
)
SELECT joined::DATE AS cohort, date_diff('month', joined, month)::INT AS months_after,
       count(DISTINCT user_id) AS cohort_size,
       count(DISTINCT user_id) FILTER (first_month <= month AND coalesce(last_month > month, true)) AS retained,
       retained / cohort_size AS retention
FROM (SELECT *, unnest(generate_series(joined, horizon, INTERVAL 1 MONTH)) AS month FROM terms) GROUP BY joined, month

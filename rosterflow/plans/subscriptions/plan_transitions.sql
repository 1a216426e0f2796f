-- uses: subscription_terms
WITH steps AS (
    SELECT user_id, plan AS to_plan,
           lag(plan) OVER (PARTITION BY user_id ORDER BY started_at, subscription_id) AS from_plan
    FROM subscription_terms WHERE user_id IS NOT NULL
)
SELECT from_plan, to_plan, count(*) AS moves, count(DISTINCT user_id) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_plan) AS share
FROM steps WHERE from_plan IS NOT NULL GROUP BY from_plan, to_plan

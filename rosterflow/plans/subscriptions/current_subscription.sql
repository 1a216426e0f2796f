-- uses: subscription_terms
SELECT user_id, subscription_id, status, plan, min(started_at) OVER customer AS first_started_at,
       count(*) OVER customer AS term_count, count(*) FILTER (status = 'wc-cancelled') OVER customer AS cancel_count
FROM subscription_terms WHERE user_id IS NOT NULL
WINDOW customer AS (PARTITION BY user_id)
QUALIFY row_number() OVER (customer ORDER BY ended_at IS NULL DESC, started_at DESC, subscription_id DESC) = 1

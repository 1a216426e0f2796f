-- uses: subscription_combinations
SELECT user_id, count(*) AS cancel_count FROM subscription_combinations WHERE post_status = 'wc-cancelled' GROUP BY 1

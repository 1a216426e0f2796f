-- uses: subscription_combinations
SELECT DISTINCT user_id FROM subscription_combinations WHERE paid

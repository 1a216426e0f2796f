-- uses: subscription_owners
SELECT * FROM subscription_owners
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY post_date NULLS FIRST, post_id) = 1

-- uses: comparable_accounts, comparable_listings, subscription_terms
SELECT email, count(DISTINCT user_id) AS accounts,
       count(DISTINCT user_id) FILTER (user_id IN (SELECT user_id FROM subscription_terms WHERE ended_at IS NULL))
           AS live_accounts,
       count(DISTINCT audience_id) AS audiences,
       CASE WHEN count(user_id) = 0 THEN 'no_account' WHEN count(audience_id) > 0 THEN 'mailed'
            WHEN bool_or(user_id IN (SELECT user_id FROM subscription_terms WHERE ended_at IS NULL))
            THEN 'subscriber_not_mailed' ELSE 'account_not_mailed' END AS finding
FROM comparable_accounts FULL JOIN comparable_listings USING (email) GROUP BY email

-- uses: subscription_terms, balance_changes, campaign_engagement
SELECT u.id AS user_id, coalesce(lower(user_email), '') AS email,
       (SELECT count(*) FROM subscription_terms t WHERE t.user_id = u.id) AS term_count,
       EXISTS (FROM subscription_terms t WHERE t.user_id = u.id AND ended_at IS NULL) AS subscribed,
       (SELECT count(*) FROM login_log WHERE uid = u.id AND login_result = 1) AS logins,
       (SELECT max(login_time) FROM login_log WHERE uid = u.id AND login_result = 1) AS last_login,
       (SELECT coalesce(sum(delta), 0) FROM balance_changes b WHERE b.user_id = u.id)::BIGINT AS points_balance,
       (SELECT count(DISTINCT module_id) FROM user_points p
        WHERE p.user_id = u.id AND points_flag = 'redeemed') AS modules,
       e.opened, e.clicked
FROM users u LEFT JOIN campaign_engagement e ON e.email = lower(u.user_email)

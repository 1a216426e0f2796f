-- uses: subscription_terms, member_logins
SELECT l.id, l.user_id, subscription_id, plan,
       CASE WHEN subscription_id IS NULL THEN 'never'
            WHEN bool_or(coalesce(ended_at > login_time, true)) OVER (PARTITION BY l.id) THEN 'subscribed'
            ELSE 'lapsed' END AS state
FROM member_logins l LEFT JOIN subscription_terms t ON t.user_id = l.user_id AND started_at <= login_time
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY started_at DESC, subscription_id DESC) = 1

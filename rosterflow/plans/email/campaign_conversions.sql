-- uses: post_attributes, single_campaign_attribution, opens_and_clicks, campaign_recipients
WITH purchases AS (
    SELECT p.id AS order_id, u.id AS user_id, lower(u.user_email) AS email, post_date,
           CASE WHEN regexp_full_match(t.meta_value, '-?[0-9]{1,12}(\.[0-9]{1,2})?')
                THEN t.meta_value::DECIMAL(28, 2) END AS amount
    FROM posts p
    LEFT JOIN (FROM post_attributes WHERE shown AND meta_key = '_customer_user') o ON o.post_id = p.id
    LEFT JOIN (FROM post_attributes WHERE shown AND meta_key = '_order_total') t ON t.post_id = p.id
    LEFT JOIN users u ON u.id = o.named_id
    WHERE post_type = 'shop_order' AND post_status = 'wc-completed' AND post_date IS NOT NULL
      AND p.id NOT IN (SELECT post_id FROM post_meta WHERE meta_key = '_subscription_renewal')
), touches AS (
    SELECT campaign_id, event_id, kind, ts, email
    FROM single_campaign_attribution JOIN opens_and_clicks USING (event_id, kind)
    JOIN campaign_recipients USING (campaign_id, profile_id) WHERE credited
)
SELECT order_id, user_id, amount, campaign_id, event_id, kind
FROM purchases
LEFT JOIN touches ON touches.email = purchases.email AND ts BETWEEN post_date - INTERVAL 5 DAY AND post_date
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY kind = 'opened', ts DESC, event_id) = 1

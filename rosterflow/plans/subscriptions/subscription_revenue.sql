-- uses: post_attributes
WITH links(subscription_id, order_id) AS (
    SELECT id, post_parent FROM posts WHERE post_parent > 0
    UNION SELECT named_id, post_id FROM post_attributes WHERE shown AND meta_key = '_subscription_renewal'
), totals AS (
    SELECT post_id AS order_id, TRY_CAST(meta_value AS DECIMAL(18, 2)) AS amount FROM post_attributes
    WHERE shown AND meta_key = '_order_total' AND regexp_full_match(meta_value, '-?[0-9]{1,12}(\.[0-9]{1,2})?')
)
SELECT subscription_id, count(*) AS orders, max(o.post_date) AS last_paid_at,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue, count(*) - count(amount) AS bad_totals
FROM links JOIN posts s ON s.id = subscription_id JOIN posts o ON o.id = order_id LEFT JOIN totals USING (order_id)
WHERE s.post_type = 'shop_subscription' AND o.post_type = 'shop_order' AND o.post_status = 'wc-completed'
GROUP BY subscription_id

-- uses: post_attributes
-- Every combination of a live subscription, an owner attribute that names an account, a line and a product.
SELECT p.id AS post_id, p.post_status, o.named_id AS user_id, i.order_item_id, m.meta_value AS product_id
FROM posts p
JOIN post_attributes o ON o.post_id = p.id AND o.meta_key = '_customer_user'
JOIN users u ON u.id = o.named_id
JOIN order_items i ON i.order_id = p.id
JOIN order_item_meta m ON m.order_item_id = i.order_item_id AND m.meta_key = '_product_id'
WHERE p.post_type = 'shop_subscription' AND p.post_status IN ('wc-active', 'wc-on-hold', 'wc-pending-cancel')
  AND m.meta_value IS NOT NULL

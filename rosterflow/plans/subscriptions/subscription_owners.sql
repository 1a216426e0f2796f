-- uses: post_attributes
SELECT named_id AS user_id, post_id, post_date, post_status
FROM posts JOIN post_attributes ON post_id = id AND meta_key = '_customer_user'
WHERE post_type = 'shop_subscription' AND post_status <> 'wc-pending' AND named_id IN (SELECT id FROM users)

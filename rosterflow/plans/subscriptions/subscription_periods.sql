SELECT id AS post_id, meta_value AS period
FROM posts LEFT JOIN (FROM post_meta WHERE meta_key = '_billing_period') m ON m.post_id = id
WHERE post_type = 'shop_subscription' AND post_status <> 'wc-pending'

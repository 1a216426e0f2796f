-- uses: post_attributes
-- Every combination of a begun subscription with its owner, name and billing period attributes.
SELECT u.id AS user_id, coalesce(lower(u.user_email), '') AS email, p.id AS post_id, p.post_date, p.post_status,
       trim(coalesce(f.meta_value, '') || ' ' || coalesce(l.meta_value, ''), ' ') AS name, b.meta_value AS period,
       parent.id IS NOT NULL AS paid
FROM posts p
JOIN post_attributes o ON o.post_id = p.id AND o.meta_key = '_customer_user'
JOIN users u ON u.id = o.named_id
LEFT JOIN (FROM user_meta WHERE meta_key = 'first_name') f ON f.user_id = u.id
LEFT JOIN (FROM user_meta WHERE meta_key = 'last_name') l ON l.user_id = u.id
LEFT JOIN (FROM post_meta WHERE meta_key = '_billing_period') b ON b.post_id = p.id
LEFT JOIN (FROM posts WHERE id > 0 AND post_type = 'shop_order' AND post_status = 'wc-completed') parent
       ON parent.id = p.post_parent
WHERE p.post_type = 'shop_subscription' AND p.post_status <> 'wc-pending'

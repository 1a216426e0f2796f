-- uses: post_attributes
SELECT p.id AS subscription_id, u.id AS user_id,
       CASE WHEN b.meta_value NOT IN ('', 'NULL') THEN b.meta_value ELSE 'unknown' END AS plan,
       p.post_status AS status, p.post_date AS started_at,
       CASE WHEN p.post_status IN ('wc-active', 'wc-on-hold', 'wc-pending-cancel') THEN NULL
            WHEN p.post_modified >= p.post_date THEN p.post_modified ELSE p.post_date END AS ended_at,
       parent.id IS NOT NULL AS paid
FROM posts p
LEFT JOIN (FROM post_attributes WHERE shown AND meta_key = '_customer_user') o ON o.post_id = p.id
LEFT JOIN (FROM post_attributes WHERE shown AND meta_key = '_billing_period') b ON b.post_id = p.id
LEFT JOIN users u ON u.id = o.named_id
LEFT JOIN (FROM posts WHERE id > 0 AND post_type = 'shop_order' AND post_status = 'wc-completed') parent
       ON parent.id = p.post_parent
WHERE p.post_type = 'shop_subscription' AND p.post_status <> 'wc-pending' AND p.post_date IS NOT NULL

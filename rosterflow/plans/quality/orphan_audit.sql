-- uses: post_attributes
WITH linking(link, text, id, found) AS (
    SELECT 'user_meta.user_id', user_id::VARCHAR, user_id, user_id IN (SELECT id FROM users) FROM user_meta
    UNION ALL SELECT 'login_log.uid', uid::VARCHAR, uid, uid IN (SELECT id FROM users) FROM login_log
    UNION ALL SELECT 'user_points.user_id', user_id::VARCHAR, user_id, user_id IN (SELECT id FROM users)
              FROM user_points
    UNION ALL SELECT 'post_meta._customer_user', meta_value, named_id, named_id IN (SELECT id FROM users)
              FROM post_attributes WHERE meta_key = '_customer_user'
    UNION ALL SELECT 'post_meta.post_id', post_id::VARCHAR, post_id, post_id IN (SELECT id FROM posts) FROM post_meta
    UNION ALL SELECT 'posts.post_parent', post_parent::VARCHAR, post_parent, post_parent IN (SELECT id FROM posts)
              FROM posts
    UNION ALL SELECT 'order_items.order_id', order_id::VARCHAR, order_id, order_id IN (SELECT id FROM posts)
              FROM order_items
    UNION ALL SELECT 'order_item_meta.order_item_id', order_item_id::VARCHAR, order_item_id,
                     order_item_id IN (SELECT order_item_id FROM order_items) FROM order_item_meta
    UNION ALL SELECT 'user_points.module_id', module_id::VARCHAR, module_id, module_id IN (SELECT id FROM point_rules)
              FROM user_points
), classed AS (
    SELECT link, CASE WHEN text IS NULL OR text = '' OR id = 0 THEN 'unset' WHEN id IS NULL THEN 'malformed'
                      WHEN found THEN 'resolved' ELSE 'orphaned' END AS class
    FROM linking
)
SELECT link, count(class) AS checked, count(*) FILTER (class = 'unset') AS unset,
       count(*) FILTER (class = 'malformed') AS malformed, count(*) FILTER (class = 'orphaned') AS orphaned,
       count(*) FILTER (class = 'resolved') AS resolved
FROM unnest([
    'user_meta.user_id', 'login_log.uid', 'user_points.user_id', 'post_meta._customer_user', 'post_meta.post_id',
    'posts.post_parent', 'order_items.order_id', 'order_item_meta.order_item_id', 'user_points.module_id'
]) AS links(link) LEFT JOIN classed USING (link)
GROUP BY link

WITH attributes(table_name, meta_id, entity_id, meta_key, meta_value) AS (
    SELECT 'user_meta', * FROM user_meta
    UNION ALL SELECT 'post_meta', * FROM post_meta
    UNION ALL SELECT 'order_item_meta', * FROM order_item_meta
)
SELECT table_name, entity_id, meta_key, count(*) AS copies, count(DISTINCT [meta_value]) AS distinct_values,
       min(meta_id) AS kept_meta_id, first(meta_value ORDER BY meta_id) AS kept_value
FROM attributes WHERE meta_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1

WITH records(table_name, record) AS (
    SELECT 'users', to_json(t) FROM users t
    UNION ALL SELECT 'user_meta', to_json(t) FROM user_meta t
    UNION ALL SELECT 'posts', to_json(t) FROM posts t
    UNION ALL SELECT 'post_meta', to_json(t) FROM post_meta t
    UNION ALL SELECT 'order_items', to_json(t) FROM order_items t
    UNION ALL SELECT 'order_item_meta', to_json(t) FROM order_item_meta t
    UNION ALL SELECT 'login_log', to_json(t) FROM login_log t
    UNION ALL SELECT 'user_points', to_json(t) FROM user_points t
    UNION ALL SELECT 'point_rules', to_json(t) FROM point_rules t
), cells AS (
    SELECT table_name, column_name, record, record ->> column_name AS value
    FROM information_schema.columns LEFT JOIN records USING (table_name)
    WHERE table_name IN ('users', 'user_meta', 'posts', 'post_meta', 'order_items', 'order_item_meta', 'login_log',
                         'user_points', 'point_rules')
)
SELECT table_name, column_name, count(record) AS row_count, count(record) - count(value) AS null_count,
       count(*) FILTER (value IN ('', 'NULL')) AS blank_count
FROM cells GROUP BY ALL

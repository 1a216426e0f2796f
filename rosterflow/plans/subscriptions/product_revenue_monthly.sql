WITH shown AS (FROM order_item_meta QUALIFY meta_id = min(meta_id) OVER (PARTITION BY order_item_id, meta_key)),
lines AS (
    SELECT date_trunc('month', o.post_date)::DATE AS month_start, o.id,
           coalesce(nullif(p.meta_value, ''), 'unknown') AS product_id,
           CASE WHEN regexp_full_match(t.meta_value, '-?[0-9]{1,12}(\.[0-9]{1,2})?')
                THEN t.meta_value::DECIMAL(18, 2) END AS amount
    FROM order_items i JOIN posts o ON o.id = i.order_id
    LEFT JOIN (FROM shown WHERE meta_key = '_product_id') p ON p.order_item_id = i.order_item_id
    LEFT JOIN (FROM shown WHERE meta_key = '_line_total') t ON t.order_item_id = i.order_item_id
    WHERE i.order_item_type = 'line_item' AND o.post_type = 'shop_order' AND o.post_status = 'wc-completed'
      AND o.post_date IS NOT NULL
)
SELECT month_start, product_id, count(*) AS line_count, count(DISTINCT id) AS order_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue, count(*) - count(amount) AS bad_totals
FROM lines GROUP BY ALL

-- uses: subscription_terms
WITH prices AS (
    SELECT order_id AS subscription_id, sum(TRY_CAST(meta_value AS DECIMAL(18, 2))) AS price
    FROM order_items
    JOIN (FROM order_item_meta WHERE meta_key = '_line_total'
          QUALIFY meta_id = min(meta_id) OVER (PARTITION BY order_item_id)) USING (order_item_id)
    WHERE order_item_type = 'line_item' AND regexp_full_match(meta_value, '-?[0-9]{1,12}(\.[0-9]{1,2})?')
    GROUP BY order_id
), terms AS (
    SELECT user_id, date_trunc('month', started_at)::DATE AS start, date_trunc('month', ended_at)::DATE AS stop,
           greatest(price, 0)
           * CASE plan WHEN 'week' THEN 52 WHEN 'month' THEN 12 WHEN 'year' THEN 1 ELSE 0 END AS worth
    FROM subscription_terms LEFT JOIN prices USING (subscription_id) WHERE user_id IS NOT NULL
), months AS (
    SELECT unnest(generate_series(min(start), max(greatest(start, stop)), INTERVAL 1 MONTH))::DATE AS month_start
    FROM terms
), customers AS (
    SELECT user_id, month_start, sum(IF(start <= month_start AND coalesce(stop > month_start, true), worth, 0)) AS now
    FROM terms, months GROUP BY ALL
), compared AS (
    SELECT *, coalesce(lag(now) OVER history, 0) AS was,
           coalesce(max(now) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ever
    FROM customers WINDOW history AS (PARTITION BY user_id ORDER BY month_start)
)
SELECT month_start, sum(was) AS opening,
       sum(IF(ever = 0, now, 0)) AS gained, sum(IF(ever > 0 AND was = 0, now, 0)) AS returned,
       sum(IF(was > 0 AND now > was, now - was, 0)) AS expanded,
       sum(IF(now > 0 AND now < was, was - now, 0)) AS contracted,
       sum(IF(now = 0, was, 0)) AS lost, sum(now) AS closing
FROM compared GROUP BY month_start

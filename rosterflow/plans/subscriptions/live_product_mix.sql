-- uses: live_lines
SELECT product_id, post_status AS status, count(*) AS line_rows, count(DISTINCT post_id) AS subscriptions,
       count(DISTINCT user_id) AS customers
FROM live_lines GROUP BY ALL

WITH labelled AS (
    SELECT coalesce(strftime(make_timestamp(transaction_date * 1000000), '%Y-%m'), 'unknown') AS month,
           CASE points_status WHEN 'added' THEN 'Added' WHEN 'deducted' THEN 'Unlocked' WHEN 'NULL' THEN ''
                              ELSE coalesce(points_status, '') END AS label,
           user_id, abs(p.user_points) AS amount
    FROM user_points p
)
SELECT ['detail', 'period', 'status', 'total'][grouping(month, label) + 1] AS level,
       coalesce(month, 'all') AS period, coalesce(label, 'all') AS status, count(*) AS transactions,
       count(DISTINCT user_id) AS members, coalesce(sum(amount), 0)::BIGINT AS points
FROM labelled GROUP BY CUBE (month, label)

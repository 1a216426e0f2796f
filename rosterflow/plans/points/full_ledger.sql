SELECT p.id, p.transaction_date, make_timestamp(p.transaction_date * 1000000)::DATE AS date,
       coalesce(lower(u.user_email), '') AS email, coalesce(p.user_points, 0) AS points,
       CASE p.points_status WHEN 'added' THEN 'Added' WHEN 'deducted' THEN 'Unlocked' WHEN 'NULL' THEN ''
                            ELSE coalesce(p.points_status, '') END AS status
FROM user_points p JOIN users u ON u.id = p.user_id

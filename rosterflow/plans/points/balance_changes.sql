SELECT *, coalesce(abs(p.user_points), 0)
          * CASE points_status WHEN 'added' THEN 1 WHEN 'deducted' THEN -1 WHEN 'expired' THEN -1 ELSE 0 END AS delta
FROM user_points p WHERE user_id IS NOT NULL

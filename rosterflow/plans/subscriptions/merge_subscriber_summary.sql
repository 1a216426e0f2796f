-- uses: summary_versions
SELECT f.* EXCLUDE (version),
       CASE WHEN s.user_id IS NULL THEN 'inserted'
            WHEN (f.date, f.email, f.name, f.status, f.payment_plan, f.cancel_count)
                 IS DISTINCT FROM (s.date, s.email, s.name, s.status, s.payment_plan, s.cancel_count) THEN 'updated'
            ELSE 'unchanged' END AS change
FROM summary_versions f LEFT JOIN (FROM summary_versions WHERE version = 'stored') s ON s.user_id = f.user_id
WHERE f.version = 'fresh'

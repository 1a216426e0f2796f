-- uses: login_report, subscriber_summary, points_ledger, completion_report, engagement_horizons
WITH tabs(tab, header, data_rows) AS (
    SELECT 'logins', 'Date,Email,Logged In', count(*) FROM login_report
    UNION ALL
    SELECT 'subscribers', 'Date,Email,Name,Status,Payment Plan,Number of Cancels', count(*) FROM subscriber_summary
    UNION ALL
    SELECT 'points', 'Date,Email,Points,Status', count(*) FROM points_ledger
    UNION ALL
    SELECT 'completion', 'Email', count(*) FROM completion_report
    UNION ALL
    SELECT 'engagement_' || n, 'email,opened,clicked', count(email)
    FROM unnest([1, 2, 4, 6]) AS horizons(n) LEFT JOIN engagement_horizons USING (n) GROUP BY n
)
SELECT tab, header, len(split(header, ','))::INT AS column_count, data_rows,
       ceil((data_rows + 1) / 50000)::BIGINT AS batches
FROM tabs

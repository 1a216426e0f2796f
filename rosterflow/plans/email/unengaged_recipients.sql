-- uses: read_audience_members, opens_and_clicks
SELECT lower(m.email) AS email, max(ts) AS last_activity, count(DISTINCT audience_id) AS audiences
FROM read_audience_members m LEFT JOIN (FROM opens_and_clicks WHERE ts < TIMESTAMP '2025-07-01') USING (profile_id)
WHERE m.email <> ''
GROUP BY 1 HAVING coalesce(max(ts) < TIMESTAMP '2025-07-01' - INTERVAL 90 DAY, true)

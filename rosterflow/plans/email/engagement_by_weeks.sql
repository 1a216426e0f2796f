-- uses: read_audience_members, opens_and_clicks
WITH profiles AS (SELECT DISTINCT lower(email) AS email, profile_id FROM read_audience_members WHERE email <> '')
SELECT weeks, email, count(*) FILTER (kind = 'opened') AS opened, count(*) FILTER (kind = 'clicked') AS clicked
FROM (SELECT *, unnest([1, 2, 4, 6]) AS weeks FROM profiles) p
LEFT JOIN opens_and_clicks e
  ON e.profile_id = p.profile_id AND ts < TIMESTAMP '2025-07-01' AND ts >= TIMESTAMP '2025-07-01' - to_weeks(weeks)
GROUP BY ALL

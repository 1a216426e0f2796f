-- uses: attributed_events
SELECT campaign_id, profile_id,
       count(*) FILTER (kind = 'opened') AS opened, count(*) FILTER (kind = 'clicked') AS clicked
FROM attributed_events GROUP BY ALL

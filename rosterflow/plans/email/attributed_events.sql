-- uses: windowed_events
SELECT campaign_id, event_id, kind, profile_id, ts, coalesce(e.matched_by, 'fallback') AS matched_by
FROM windowed_events e
WHERE campaign_id NOT IN (
    SELECT resource_id FROM catalog_pages WHERE resource = 'campaign_events' AND http_status <> 200
)
QUALIFY profile_id IS NOT NULL
    AND (e.matched_by IS NOT NULL OR count(e.matched_by) OVER (PARTITION BY campaign_id, kind) = 0)

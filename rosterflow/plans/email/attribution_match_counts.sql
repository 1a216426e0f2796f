-- uses: campaign_windows, resolve_metrics, windowed_events
SELECT campaign_id, kind, count(event_id) AS window_events, count(matched_by) AS matched_events,
       window_events > 0 AND matched_events = 0 AS uses_fallback
FROM (SELECT campaign_id, unnest((SELECT list(kind) FROM resolve_metrics)) AS kind FROM campaign_windows)
LEFT JOIN windowed_events USING (campaign_id, kind)
GROUP BY campaign_id, kind

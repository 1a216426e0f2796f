-- uses: campaign_windows, opens_and_clicks
SELECT campaign_id, event_id, kind, profile_id, ts,
       CASE WHEN list_contains(message_ids, message_id) THEN 'message'
            WHEN name <> '' AND (contains(name, campaign_name) OR contains(campaign_name, name)) THEN 'name'
       END AS matched_by
FROM opens_and_clicks JOIN campaign_windows ON ts >= window_start AND ts < window_end

-- uses: windowed_events
SELECT campaign_id, event_id, kind, matched_by FROM windowed_events WHERE matched_by IS NOT NULL

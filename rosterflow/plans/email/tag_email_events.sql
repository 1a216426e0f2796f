-- uses: distinct_events
SELECT event_id, metric_id, profile_id, ts, message_id, campaign_name FROM distinct_events

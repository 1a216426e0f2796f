-- uses: pulled_events
SELECT DISTINCT event_id, metric_id, profile_id, ts,
       CASE WHEN event_id IN (SELECT event_id FROM pulled_events) THEN 'both' ELSE 'history' END AS origin
FROM email_events
UNION ALL
SELECT event_id, metric_id, profile_id, ts, 'pull' FROM pulled_events ANTI JOIN email_events USING (event_id)

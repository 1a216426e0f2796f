-- Each event once, with its properties as `doc` if they are a JSON object.
SELECT event_id, metric_id, nullif(profile_id, '') AS profile_id, ts, doc,
       coalesce(nullif(doc ->> '$."$message"', ''), nullif(doc ->> '$."$attributed_message"', ''),
                nullif(doc ->> '$."Message ID"', ''), nullif(doc ->> '$.message_id', '')) AS message_id,
       coalesce(nullif(doc ->> '$."Campaign Name"', ''), nullif(doc ->> '$."Campaign Name "', '')) AS campaign_name
FROM (
    SELECT *, CASE WHEN json_type(TRY_CAST(props AS JSON)) = 'OBJECT' THEN TRY_CAST(props AS JSON) END AS doc
    FROM (SELECT DISTINCT * FROM email_events)
)

-- uses: read_campaigns, read_campaign_details
WITH sent AS (
    SELECT campaign_id, name, coalesce(d.send_time, '') AS text, d.message_ids AS listed
    FROM read_campaigns LEFT JOIN read_campaign_details d USING (campaign_id)
    WHERE channel = 'email' AND status = 'Sent'
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(
                  text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?'
              ) THEN TRY_CAST(regexp_extract(text, '^.{10}([T ][\d:]+)?') AS TIMESTAMP) END AS clock
    FROM sent
)
SELECT campaign_id, name,
       coalesce(clock, TIMESTAMP '2025-07-01' - to_days(CASE WHEN text = '' THEN 30 ELSE 60 END)) AS anchor,
       anchor - INTERVAL 1 DAY AS window_start, anchor + INTERVAL 60 DAY AS window_end,
       CASE WHEN len(listed) > 0 THEN list_sort(list_distinct(listed)) ELSE [campaign_id] END AS message_ids
FROM parsed

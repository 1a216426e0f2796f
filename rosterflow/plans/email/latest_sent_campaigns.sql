-- uses: read_campaigns
SELECT campaign_id, (row_number() OVER (ORDER BY sort_key DESC, seq))::INT AS recency, name, sort_key
FROM (SELECT *, coalesce(nullif(send_time, ''), created_at, '') AS sort_key FROM read_campaigns)
WHERE channel = 'email' AND status = 'Sent' AND contains(name, 'Newsletter')
QUALIFY recency <= 6

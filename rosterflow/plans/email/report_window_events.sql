-- uses: windowed_events, latest_sent_campaigns
SELECT * FROM windowed_events SEMI JOIN latest_sent_campaigns USING (campaign_id)

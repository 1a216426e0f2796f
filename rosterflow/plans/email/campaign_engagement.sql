-- uses: recipient_engagement, latest_sent_campaigns
SELECT email, sum(opened)::BIGINT AS opened, sum(clicked)::BIGINT AS clicked
FROM recipient_engagement JOIN latest_sent_campaigns USING (campaign_id) GROUP BY email

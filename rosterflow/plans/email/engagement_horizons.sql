-- uses: recipient_engagement, latest_sent_campaigns
SELECT n, email, sum(opened)::BIGINT AS opened, sum(clicked)::BIGINT AS clicked
FROM recipient_engagement JOIN latest_sent_campaigns USING (campaign_id)
JOIN unnest([1, 2, 4, 6]) AS horizons(n) ON recency <= n
GROUP BY n, email

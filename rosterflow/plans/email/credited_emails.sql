-- uses: campaign_recipients
SELECT campaign_id, profile_id, email FROM campaign_recipients WHERE credited

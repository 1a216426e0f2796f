-- uses: campaign_profile_engagement, credited_emails
SELECT * FROM campaign_profile_engagement JOIN credited_emails USING (campaign_id, profile_id)

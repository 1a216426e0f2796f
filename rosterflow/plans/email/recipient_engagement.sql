-- uses: campaign_recipients, campaign_profile_engagement
SELECT campaign_id, email, coalesce(sum(opened) FILTER (credited), 0)::BIGINT AS opened,
       coalesce(sum(clicked) FILTER (credited), 0)::BIGINT AS clicked
FROM campaign_recipients LEFT JOIN campaign_profile_engagement USING (campaign_id, profile_id)
GROUP BY campaign_id, email

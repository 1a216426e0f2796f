-- uses: campaign_listings
SELECT campaign_id, profile_id, raw_email, lower(raw_email) AS email,
       profile_id <> '' AND min(position) = max(min(position)) OVER (PARTITION BY campaign_id, profile_id) AS credited
FROM campaign_listings GROUP BY campaign_id, profile_id, raw_email

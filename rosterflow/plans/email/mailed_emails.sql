-- uses: campaign_listings
SELECT lower(raw_email) AS email, list_sort(list(DISTINCT audience_id)) AS audiences FROM campaign_listings GROUP BY 1

-- uses: opens_and_clicks, event_campaign_matches, campaign_windows
SELECT event_id, kind, campaign_id, matched_by, count(campaign_id) OVER (PARTITION BY event_id) AS candidates
FROM opens_and_clicks
LEFT JOIN event_campaign_matches USING (event_id, kind) LEFT JOIN campaign_windows USING (campaign_id)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY matched_by = 'name', anchor DESC, campaign_id) = 1

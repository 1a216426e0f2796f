-- uses: campaign_windows, included_audiences
SELECT campaign_id, name,
       CASE WHEN campaign_id IN (SELECT campaign_id FROM included_audiences WHERE skipped) THEN 'recipients_failed'
            WHEN campaign_id IN (SELECT resource_id FROM catalog_pages
                                 WHERE resource = 'campaign_events' AND http_status <> 200)
            THEN 'engagement_failed' ELSE 'ok' END AS fetch_state
FROM campaign_windows

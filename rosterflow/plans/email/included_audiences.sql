-- uses: campaign_windows, read_campaign_details, resolve_audiences
SELECT *, bool_or(outcome = 'failed') OVER (PARTITION BY campaign_id) AS skipped
FROM (
    SELECT campaign_id, unnest(range(len(audience_ids))) AS place, unnest(audience_ids) AS audience_id
    FROM read_campaign_details SEMI JOIN campaign_windows USING (campaign_id)
) JOIN resolve_audiences USING (audience_id)

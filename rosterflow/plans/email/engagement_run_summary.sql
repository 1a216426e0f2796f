-- uses: latest_sent_campaigns, campaign_fetch_states, campaign_recipients, attribution_match_counts
WITH firsts AS (
    SELECT min(recency) AS recency
    FROM campaign_recipients JOIN latest_sent_campaigns USING (campaign_id) GROUP BY email
), fallbacks AS (
    SELECT campaign_id, sum(window_events) FILTER (kind = 'opened') AS opens,
           sum(window_events) FILTER (kind = 'clicked') AS clicks
    FROM attribution_match_counts JOIN campaign_fetch_states USING (campaign_id)
    WHERE uses_fallback AND fetch_state = 'ok' GROUP BY campaign_id
)
SELECT campaign_id, recency, c.name, fetch_state,
       CASE WHEN fetch_state <> 'recipients_failed'
            THEN (SELECT count(*) FROM campaign_recipients r WHERE r.campaign_id = c.campaign_id) END AS recipients,
       (SELECT count(*) FROM firsts f WHERE f.recency = c.recency) AS new_emails,
       (SELECT count(*) FROM firsts f WHERE f.recency <= c.recency) AS report_rows,
       coalesce(opens, 0)::BIGINT AS fallback_opens, coalesce(clicks, 0)::BIGINT AS fallback_clicks
FROM latest_sent_campaigns c JOIN campaign_fetch_states USING (campaign_id) LEFT JOIN fallbacks USING (campaign_id)

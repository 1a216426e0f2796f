-- uses: campaign_fetch_states, recipient_engagement
SELECT campaign_id, fetch_state, count(email) AS recipients,
       coalesce(sum(opened), 0)::BIGINT AS opens, coalesce(sum(clicked), 0)::BIGINT AS clicks,
       count(*) FILTER (opened > 0) AS openers, count(*) FILTER (clicked > 0) AS clickers,
       CASE WHEN fetch_state = 'ok' THEN openers / nullif(recipients, 0) END AS open_rate,
       CASE WHEN fetch_state = 'ok' THEN clickers / nullif(recipients, 0) END AS click_rate
FROM campaign_fetch_states LEFT JOIN recipient_engagement USING (campaign_id) GROUP BY campaign_id, fetch_state

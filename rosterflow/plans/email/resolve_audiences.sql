-- uses: read_audience_members
WITH judged AS (
    SELECT resource_id AS audience_id, resource AS kind,
           CASE coalesce(arg_min(http_status, page_no) FILTER (http_status <> 200), 200)
                WHEN 200 THEN 'ok' WHEN 404 THEN 'missing' ELSE 'failed' END AS outcome
    FROM feed_pages WHERE resource IN ('segment', 'list') GROUP BY resource_id, resource
), taken AS (
    FROM judged WHERE outcome <> 'missing'
    QUALIFY row_number() OVER (PARTITION BY audience_id ORDER BY kind = 'list') = 1
)
SELECT a.audience_id, t.kind, coalesce(t.outcome, 'missing') AS outcome,
       count(m.seq) FILTER (t.outcome = 'ok') AS members
FROM (SELECT DISTINCT audience_id FROM judged) a
LEFT JOIN taken t ON t.audience_id = a.audience_id
LEFT JOIN read_audience_members m ON m.audience_id = t.audience_id AND m.kind = t.kind
GROUP BY ALL

-- uses: resolve_audiences, read_audience_members
WITH sets AS (
    SELECT audience_id, coalesce(list(DISTINCT lower(email)) FILTER (email <> ''), []) AS emails
    FROM resolve_audiences LEFT JOIN read_audience_members USING (audience_id, kind) WHERE outcome = 'ok' GROUP BY 1
)
SELECT a.audience_id AS audience_a, b.audience_id AS audience_b, len(a.emails) AS size_a, len(b.emails) AS size_b,
       size_a + size_b - len(list_distinct(a.emails || b.emails)) AS shared,
       shared / nullif(size_a + size_b - shared, 0) AS jaccard
FROM sets a JOIN sets b ON a.audience_id < b.audience_id

-- uses: distinct_events
WITH totalled AS (
    SELECT *, date_trunc('month', ts)::DATE AS month_start, count(*) OVER (PARTITION BY month_start, metric_id) AS total
    FROM distinct_events
), keyed AS (SELECT *, unnest(list_distinct(json_keys(doc))) AS property FROM totalled)
SELECT month_start, metric_id, property, count(*) AS present,
       count(*) FILTER (coalesce(doc ->> ('/' || replace(replace(property, '~', '~0'), '/', '~1')), '') = '') AS blank,
       count(*) / total AS coverage
FROM keyed GROUP BY month_start, metric_id, property, total

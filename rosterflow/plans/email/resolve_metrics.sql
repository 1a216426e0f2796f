-- uses: read_metrics
WITH named AS (
    SELECT *, CASE name WHEN 'Opened Email' THEN 'opened' ELSE 'clicked' END AS kind,
           count(DISTINCT name) OVER (ORDER BY page_no) AS kinds_so_far
    FROM read_metrics WHERE name IN ('Opened Email', 'Clicked Email')
), last_page AS (SELECT coalesce(min(page_no), 9223372036854775807) FROM named WHERE kinds_so_far = 2)
SELECT kind, last(metric_id ORDER BY page_no, position) AS metric_id
FROM named
WHERE page_no <= (FROM last_page) AND NOT EXISTS (
    FROM catalog_pages c
    WHERE resource = 'metrics' AND resource_id = 'all' AND http_status <> 200 AND c.page_no <= (FROM last_page)
)
GROUP BY kind

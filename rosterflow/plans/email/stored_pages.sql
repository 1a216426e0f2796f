-- Each page once, with its body as `doc` if it is readable.
SELECT source_table, resource, resource_id, page_no, http_status, count(*) AS copies,
       CASE WHEN http_status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
            THEN TRY_CAST(body AS JSON) END AS doc
FROM (SELECT 'catalog_pages' AS source_table, * FROM catalog_pages UNION ALL SELECT 'feed_pages', * FROM feed_pages)
GROUP BY source_table, resource, resource_id, page_no, http_status, body

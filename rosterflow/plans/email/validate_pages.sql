-- uses: stored_pages
SELECT source_table, resource, resource_id, page_no, copies,
       CASE WHEN http_status = 404 THEN 'not_found' WHEN http_status <> 200 THEN 'http_error'
            WHEN doc IS NULL THEN 'unreadable' ELSE 'ok' END AS verdict,
       CASE WHEN doc IS NULL THEN NULL WHEN json_type(doc, '$.data') = 'OBJECT' THEN 1
            ELSE coalesce(json_array_length(doc, '$.data'), 0) END::INT AS entries
FROM stored_pages

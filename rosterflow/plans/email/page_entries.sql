-- uses: stored_pages
SELECT *, entry ->> '$.id' AS id,
       row_number() OVER (PARTITION BY source_table, resource, resource_id ORDER BY page_no, position) - 1 AS seq
FROM (
    SELECT source_table, resource, resource_id, page_no, unnest(range(len(data))) AS position, unnest(data) AS entry
    FROM (SELECT *, json_extract(doc, '$.data[*]') AS data FROM stored_pages)
)

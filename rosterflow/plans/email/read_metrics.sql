-- uses: page_entries
SELECT page_no, position::INT AS position, id AS metric_id, coalesce(entry ->> '$.attributes.name', '') AS name
FROM page_entries WHERE source_table = 'catalog_pages' AND resource = 'metrics' AND resource_id = 'all' AND id <> ''

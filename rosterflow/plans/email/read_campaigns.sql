-- uses: page_entries
SELECT resource_id AS channel, id AS campaign_id, seq, coalesce(entry ->> '$.attributes.name', '') AS name,
       coalesce(entry ->> '$.attributes.status', '') AS status, entry ->> '$.attributes.send_time' AS send_time,
       entry ->> '$.attributes.created_at' AS created_at
FROM page_entries WHERE source_table = 'catalog_pages' AND resource = 'campaigns' AND id <> ''
QUALIFY seq = min(seq) OVER (PARTITION BY resource_id, id)

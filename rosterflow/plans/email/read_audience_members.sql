-- uses: page_entries
SELECT resource_id AS audience_id, resource AS kind, seq, id AS profile_id, entry ->> '$.attributes.email' AS email
FROM page_entries WHERE source_table = 'feed_pages' AND resource IN ('segment', 'list')

-- uses: stored_pages
SELECT resource_id AS campaign_id, doc ->> '$.data.attributes.send_time' AS send_time,
       json_extract_string(doc, '$.data.attributes.audiences.included[*]') AS audience_ids,
       [id FOR id IN json_extract_string(doc, '$.data.relationships."campaign-messages".data[*].id') IF id <> '']
           AS message_ids
FROM stored_pages WHERE source_table = 'catalog_pages' AND resource = 'campaign' AND page_no = 0 AND doc IS NOT NULL

-- uses: page_entries
-- The properties are JSON here, as the spacing and key order of their text are free.
WITH timed AS (
    SELECT *, entry -> '$.attributes.event_properties' AS properties, entry ->> '$.attributes.datetime' AS text,
           CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN timezone('UTC', TRY_CAST(text AS TIMESTAMPTZ)) END AS ts
    FROM page_entries WHERE source_table = 'feed_pages' AND resource = 'events' AND id <> ''
)
SELECT id AS event_id, resource_id AS metric_id, entry ->> '$.relationships.profile.data.id' AS profile_id, ts,
       CASE WHEN json_type(properties) = 'OBJECT' THEN properties END AS props,
       coalesce(len(json_keys(props)), 0)::INT AS property_count
FROM timed WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY resource_id, seq) = 1

-- post_meta with the ID that each value names, if any, and whether it is the row that the site shows.
SELECT *,
       CASE WHEN regexp_full_match(meta_value, ' *[0-9]+ *') THEN TRY_CAST(trim(meta_value) AS BIGINT) END AS named_id,
       meta_id = min(meta_id) OVER (PARTITION BY post_id, meta_key) AS shown
FROM post_meta

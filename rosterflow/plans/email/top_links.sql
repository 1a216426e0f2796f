-- uses: opens_and_clicks
WITH links AS (
    SELECT message_id, doc ->> '$.URL' AS url, count(DISTINCT profile_id) AS clickers, count(*) AS clicks
    FROM opens_and_clicks WHERE kind = 'clicked' AND message_id IS NOT NULL AND url <> '' GROUP BY ALL
)
SELECT message_id, (row_number() OVER (PARTITION BY message_id ORDER BY clickers DESC, clicks DESC, url))::INT AS place,
       url, clickers, clicks
FROM links QUALIFY place <= 3

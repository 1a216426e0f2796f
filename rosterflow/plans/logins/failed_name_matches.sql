-- uses: failed_attempts
-- Two texts are within one edit if they have the same head and tail around a gap of at most one character.
WITH typed AS (
    SELECT lower(trim(user_login, ' ')) AS text, count(*) AS failures FROM failed_attempts WHERE text <> '' GROUP BY 1
), names AS (
    SELECT DISTINCT id AS user_id, lower(trim(name, ' ')) AS text
    FROM users, unnest([user_login, user_email]) AS n(name) WHERE text <> ''
), gapped AS (
    SELECT text, left(text, cut) AS head, substr(text, cut + 1 + gap) AS tail
    FROM (SELECT text FROM typed UNION SELECT text FROM names),
         unnest(range(length(text) + 1)) AS c(cut), unnest([0, 1]) AS g(gap)
)
SELECT text AS typed_name, user_id, 0 AS distance, failures FROM typed JOIN names USING (text)
UNION
SELECT t.text, n.user_id, 1, t.failures
FROM typed t JOIN gapped a ON a.text = t.text JOIN gapped b USING (head, tail) JOIN names n ON n.text = b.text
WHERE t.text NOT IN (SELECT text FROM names)

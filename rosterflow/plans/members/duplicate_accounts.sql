-- uses: comparable_accounts
-- Two texts are within one edit if they have the same head and tail around a gap of at most one character.
WITH gapped AS (
    SELECT user_id, email, left(email, cut) AS head, substr(email, cut + 1 + gap) AS tail
    FROM comparable_accounts, unnest(range(length(email) + 1)) AS c(cut), unnest([0, 1]) AS g(gap)
)
SELECT DISTINCT a.user_id AS user_a, b.user_id AS user_b, (a.email <> b.email)::INT AS distance
FROM gapped a JOIN gapped b USING (head, tail) WHERE a.user_id < b.user_id

-- uses: comparable_accounts, duplicate_accounts
WITH RECURSIVE links(a, b) AS (
    SELECT user_a, user_b FROM duplicate_accounts UNION ALL SELECT user_b, user_a FROM duplicate_accounts
), reach(user_id, other) AS (SELECT a, a FROM links UNION SELECT user_id, b FROM reach JOIN links ON a = other)
SELECT user_id, email, min(other) AS group_id, count(*) AS group_size
FROM reach JOIN comparable_accounts USING (user_id) GROUP BY ALL

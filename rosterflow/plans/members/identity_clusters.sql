-- uses: comparable_accounts, comparable_listings
WITH RECURSIVE listed AS (SELECT DISTINCT email, profile_id FROM comparable_listings),
links AS (SELECT DISTINCT a.email AS a, b.email AS b FROM listed a JOIN listed b USING (profile_id)),
emails AS (SELECT DISTINCT email FROM (SELECT email FROM comparable_accounts UNION ALL SELECT email FROM listed)),
reach(email, other) AS (SELECT email, email FROM emails UNION SELECT email, b FROM reach JOIN links ON a = other)
SELECT r.email, min(other) AS cluster_email, count(DISTINCT other) AS cluster_size,
       count(DISTINCT profile_id) AS profiles, count(DISTINCT user_id) AS accounts
FROM reach r LEFT JOIN listed l ON l.email = other LEFT JOIN comparable_accounts u ON u.email = other
GROUP BY r.email

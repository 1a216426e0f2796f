-- uses: member_logins
WITH RECURSIVE used AS (SELECT DISTINCT user_id, ip FROM member_logins WHERE ip <> ''),
private AS (SELECT * FROM used QUALIFY count(*) OVER (PARTITION BY ip) <= 20),
links AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM private a JOIN private b USING (ip)),
reach(user_id, other) AS (
    SELECT user_id, user_id FROM used UNION SELECT user_id, b FROM reach JOIN links ON a = other
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id

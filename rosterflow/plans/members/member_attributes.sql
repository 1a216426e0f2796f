WITH shown AS (
    SELECT user_id, meta_key, CASE WHEN meta_value NOT IN ('', 'NULL') THEN meta_value END AS value
    FROM user_meta QUALIFY meta_id = min(meta_id) OVER (PARTITION BY user_id, meta_key)
)
SELECT u.id AS user_id, coalesce(lower(user_email), '') AS email,
       max(value) FILTER (meta_key = 'first_name') AS first_name,
       max(value) FILTER (meta_key = 'last_name') AS last_name,
       max(value) FILTER (meta_key = 'nickname') AS nickname,
       max(value) FILTER (meta_key = 'billing_city') AS billing_city,
       coalesce(nullif(trim(concat(first_name, ' ', last_name), ' '), ''), 'N/A') AS name
FROM users u LEFT JOIN shown ON shown.user_id = u.id GROUP BY u.id, user_email

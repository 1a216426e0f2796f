SELECT l.id, l.login_time::DATE AS date,
       coalesce(nullif(CASE WHEN l.login_result = 1 THEN u.user_email ELSE l.user_login END, 'NULL'), '') AS email,
       CASE WHEN l.login_result = 1 THEN 'Success' ELSE 'Failed' END AS logged_in
FROM login_log l LEFT JOIN users u ON u.id = l.uid
WHERE l.login_time >= TIMESTAMP '2023-01-01'

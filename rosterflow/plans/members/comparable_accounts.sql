SELECT id AS user_id, lower(trim(user_email, ' ')) AS email FROM users WHERE contains(user_email, '@')

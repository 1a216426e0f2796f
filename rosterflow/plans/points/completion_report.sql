-- uses: qualifying_lines, unlock_progress
SELECT coalesce(lower(user_email), '') AS email
FROM qualifying_lines JOIN unlock_progress USING (user_id) JOIN users ON id = user_id
WHERE complete_by_count

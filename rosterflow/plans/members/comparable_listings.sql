-- uses: read_audience_members
SELECT audience_id, nullif(profile_id, '') AS profile_id, lower(trim(email, ' ')) AS email
FROM read_audience_members WHERE contains(email, '@')

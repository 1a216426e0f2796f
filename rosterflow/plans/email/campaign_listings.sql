-- uses: included_audiences, read_audience_members
-- Every listing with an email in a campaign's audiences, numbered in the order in which they are gone through.
SELECT campaign_id, audience_id, coalesce(profile_id, '') AS profile_id, email AS raw_email,
       row_number() OVER (PARTITION BY campaign_id ORDER BY place, seq) AS position
FROM included_audiences JOIN read_audience_members USING (audience_id, kind)
WHERE NOT skipped AND email <> ''

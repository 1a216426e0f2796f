-- uses: credited_engagement
SELECT email, sum(opened)::BIGINT AS opened, sum(clicked)::BIGINT AS clicked FROM credited_engagement GROUP BY email

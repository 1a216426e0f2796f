-- uses: campaign_engagement
SELECT trim(regexp_extract(email, '@([^@]*)$', 1), ' ') AS mail_domain, count(*) AS recipients,
       count(*) FILTER (opened > 0) AS openers, count(*) FILTER (clicked > 0) AS clickers,
       sum(opened)::BIGINT AS opens, sum(clicked)::BIGINT AS clicks, openers / recipients AS open_rate
FROM campaign_engagement GROUP BY 1

-- uses: failed_attempts
SELECT source_kind, source, count(*) AS failures
FROM (SELECT 'name' AS source_kind, lower(trim(user_login, ' ')) AS source FROM failed_attempts
      UNION ALL SELECT 'ip', ip FROM failed_attempts)
WHERE source <> ''
GROUP BY source_kind, source HAVING count(*) * 500 >= (SELECT count(*) FROM failed_attempts)

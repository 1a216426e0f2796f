-- uses: opens_and_clicks
SELECT weekday, hour_of_day, count(*) FILTER (kind = 'opened') AS opens, count(*) FILTER (kind = 'clicked') AS clicks,
       count(DISTINCT profile_id) AS readers
FROM (SELECT (range // 24 + 1)::INT AS weekday, (range % 24)::INT AS hour_of_day FROM range(168))
LEFT JOIN opens_and_clicks ON isodow(ts) = weekday AND hour(ts) = hour_of_day
GROUP BY ALL

-- uses: subscription_terms
WITH terms AS (
    SELECT plan, date_trunc('month', started_at) AS first_month, date_trunc('month', ended_at) AS last_month
    FROM subscription_terms
), months AS (
    SELECT generate_series(min(first_month), max(greatest(first_month, last_month)), INTERVAL 1 MONTH) FROM terms
)
SELECT plan, month::DATE AS month_start,
       count(*) FILTER (first_month < month AND coalesce(last_month >= month, true)) AS opening,
       count(*) FILTER (first_month = month) AS started,
       count(*) FILTER (last_month = month) AS ended,
       opening + started - ended AS closing,
       count(*) FILTER (first_month < month AND last_month = month) / nullif(opening, 0) AS churn_rate
FROM (SELECT *, unnest((FROM months)) AS month FROM terms) GROUP BY plan, month

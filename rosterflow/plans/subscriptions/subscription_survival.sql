-- uses: subscription_terms
WITH terms AS (
    SELECT plan, coalesce(ended_at < TIMESTAMP '2025-07-01', false) AS is_over,
           CASE WHEN is_over THEN ended_at::DATE ELSE DATE '2025-07-01' END - started_at::DATE AS days
    FROM subscription_terms WHERE started_at < TIMESTAMP '2025-07-01'
), steps AS (
    SELECT plan, s.days::INT AS duration_days, count(*) AS at_risk,
           count(*) FILTER (t.is_over AND t.days = s.days) AS ended
    FROM (SELECT DISTINCT plan, days FROM terms WHERE is_over) s JOIN terms t USING (plan)
    WHERE t.days >= s.days GROUP BY ALL
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY plan ORDER BY duration_days) AS survival FROM steps

-- uses: subscription_terms
WITH reached AS (
    SELECT *, max(coalesce(ended_at, 'infinity')) OVER (
        PARTITION BY user_id ORDER BY started_at, subscription_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS covered
    FROM subscription_terms WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(*) FILTER (started_at > covered)
                  OVER (PARTITION BY user_id ORDER BY started_at, subscription_id) AS spell
    FROM reached
), spells AS (
    SELECT user_id, spell::INT AS spell_no, min(started_at) AS started_at,
           CASE WHEN count(ended_at) = count(*) THEN max(ended_at) END AS ended_at, count(*) AS term_count
    FROM numbered GROUP BY user_id, spell
)
SELECT *, (started_at::DATE - lag(ended_at::DATE) OVER (PARTITION BY user_id ORDER BY spell_no))::INT AS gap_days
FROM spells

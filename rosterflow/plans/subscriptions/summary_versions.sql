-- uses: subscription_combinations
-- The subscriber summary from all posts ('fresh') and from those not dated 2025 or later ('stored').
WITH base AS (
    SELECT 'fresh' AS version, * FROM subscription_combinations
    UNION ALL
    SELECT 'stored', c.* REPLACE (c.paid AND coalesce(parent.post_date < TIMESTAMP '2025-01-01', true) AS paid)
    FROM subscription_combinations c
    JOIN posts p ON p.id = c.post_id LEFT JOIN posts parent ON parent.id = p.post_parent
    WHERE coalesce(c.post_date < TIMESTAMP '2025-01-01', true)
)
SELECT version, user_id, post_date::DATE AS date, email,
       CASE WHEN base.name IN ('', 'NULL') THEN 'N/A' ELSE base.name END AS name,
       CASE post_status WHEN 'wc-active' THEN 'Active' WHEN 'wc-cancelled' THEN 'Cancelled'
                        WHEN 'wc-pending-cancel' THEN 'Pending Cancel' WHEN 'wc-on-hold' THEN 'On Hold'
                        WHEN 'NULL' THEN '' ELSE post_status END AS status,
       CASE period WHEN 'month' THEN 'Monthly' WHEN 'year' THEN 'Yearly' WHEN 'NULL' THEN ''
                   ELSE coalesce(period, '') END AS payment_plan,
       count(*) FILTER (post_status = 'wc-cancelled') OVER customer AS cancel_count
FROM base
WINDOW customer AS (PARTITION BY version, user_id)
QUALIFY bool_or(paid) OVER customer
    AND row_number() OVER (customer ORDER BY post_date NULLS FIRST, post_id, base.name, period NULLS FIRST) = 1

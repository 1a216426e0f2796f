-- uses: excluded_modules
-- Each member's distinct modules that count for completion, with the earliest real date, if there is one.
SELECT user_id, module_id, min(transaction_date) FILTER (transaction_date > 0) AS unlocked_at
FROM user_points
WHERE points_flag = 'redeemed' AND user_id IS NOT NULL AND module_id NOT IN (FROM excluded_modules)
GROUP BY ALL

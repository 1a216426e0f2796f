WITH unlocks AS (
    SELECT user_id, module_id, min(transaction_date) AS unlocked_at FROM user_points
    WHERE points_flag = 'redeemed' AND user_id IS NOT NULL AND module_id IS NOT NULL AND transaction_date > 0
    GROUP BY ALL
), steps AS (
    SELECT lag(module_id) OVER member AS from_module, module_id AS to_module,
           unlocked_at - lag(unlocked_at) OVER member AS seconds
    FROM unlocks WINDOW member AS (PARTITION BY user_id ORDER BY unlocked_at, module_id)
)
SELECT from_module, to_module, count(*) AS members, count(*) / sum(count(*)) OVER (PARTITION BY from_module) AS share,
       median(seconds::DOUBLE) AS median_seconds
FROM steps WHERE from_module IS NOT NULL GROUP BY from_module, to_module

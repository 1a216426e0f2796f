WITH unlocks AS (
    SELECT user_id, module_id, count(*) OVER (PARTITION BY module_id) AS members
    FROM user_points WHERE points_flag = 'redeemed' AND user_id IS NOT NULL AND module_id IS NOT NULL
    GROUP BY user_id, module_id
), pairs AS (
    SELECT a.module_id AS module_a, b.module_id AS module_b, count(*) AS members_both,
           a.members AS members_a, b.members AS members_b
    FROM unlocks a JOIN unlocks b ON a.user_id = b.user_id AND a.module_id < b.module_id GROUP BY ALL
)
SELECT *, members_both * (SELECT count(DISTINCT user_id) FROM unlocks) / (members_a * members_b) AS lift FROM pairs

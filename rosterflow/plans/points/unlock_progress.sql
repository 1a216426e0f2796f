-- uses: counted_unlocks, required_modules
WITH members AS (
    SELECT user_id, list(module_id) AS held FROM counted_unlocks WHERE user_id IN (SELECT id FROM users) GROUP BY 1
), wanted AS (
    SELECT *, (SELECT coalesce(list(module_id ORDER BY module_id), []) FROM required_modules) AS needed FROM members
), compared AS (
    SELECT user_id, len(held) AS unlocked, len(needed) AS required,
           [m FOR m IN needed IF NOT list_contains(held, m)] AS missing_modules
    FROM wanted
)
SELECT *, unlocked = required AS complete_by_count, len(missing_modules) = 0 AS complete_by_modules FROM compared

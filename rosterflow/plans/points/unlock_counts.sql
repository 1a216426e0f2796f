-- uses: counted_unlocks
SELECT user_id, count(*) AS unlocked FROM counted_unlocks GROUP BY user_id

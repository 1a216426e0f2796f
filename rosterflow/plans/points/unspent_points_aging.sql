-- uses: balance_changes
SELECT id, user_id, delta AS granted,
       least(delta, sum(greatest(delta, 0)) OVER (member ORDER BY transaction_date NULLS FIRST, id)
                    + sum(least(delta, 0)) OVER member)::BIGINT AS remaining,
       (DATE '2025-07-01' - make_timestamp(transaction_date * 1000000)::DATE)::INT AS age_days
FROM balance_changes
WINDOW member AS (PARTITION BY user_id)
QUALIFY remaining > 0

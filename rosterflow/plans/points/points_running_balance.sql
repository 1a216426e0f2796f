-- uses: balance_changes
SELECT id, user_id, delta,
       (sum(delta) OVER (PARTITION BY user_id ORDER BY transaction_date NULLS FIRST, id))::BIGINT AS balance
FROM balance_changes

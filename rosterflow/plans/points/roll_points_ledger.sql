-- uses: full_ledger
SELECT id, date, email, points, status FROM full_ledger
ORDER BY transaction_date DESC NULLS LAST, email, points, status, id LIMIT 500

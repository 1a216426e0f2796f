-- uses: full_ledger
SELECT date, email, points, status FROM full_ledger
ORDER BY transaction_date DESC NULLS LAST, email, points, status LIMIT 1499999

SELECT id, login_time, row_number() OVER (ORDER BY login_time NULLS FIRST, id) + 1 AS row_no,
       (row_no - 1) // 50000 AS batch_no
FROM login_log

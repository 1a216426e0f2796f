WITH dated(table_name, id, day) AS (
    SELECT 'login_log', id, login_time::DATE FROM login_log WHERE login_time IS NOT NULL
    UNION ALL
    SELECT 'user_points', id, make_timestamp(transaction_date * 1000000)::DATE
    FROM user_points WHERE transaction_date > 0
)
SELECT table_name, days_late, count(*) AS row_count
FROM (SELECT *, (max(day) OVER (PARTITION BY table_name ORDER BY id) - day)::INT AS days_late FROM dated)
GROUP BY ALL

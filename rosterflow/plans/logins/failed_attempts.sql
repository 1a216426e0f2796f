SELECT * FROM login_log WHERE login_result IS DISTINCT FROM 1

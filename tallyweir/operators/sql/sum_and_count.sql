SELECT sum(value) AS total_value, count(*) AS row_count FROM transactions HAVING count(*) > 0

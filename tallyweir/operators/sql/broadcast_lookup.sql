SELECT month_start, sum(value) AS total, count(*) AS row_count FROM transactions GROUP BY ALL

SELECT from_address, sum(value) AS total_value FROM transactions GROUP BY ALL

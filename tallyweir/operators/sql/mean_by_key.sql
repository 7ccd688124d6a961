SELECT from_address, sum(value)::VARCHAR::DOUBLE / count(*) AS avg_value
FROM transactions GROUP BY ALL

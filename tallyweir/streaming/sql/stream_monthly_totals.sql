SELECT strftime(utc_day, '%m %Y') AS month, count(*) AS tx_count, sum(value) AS total_value,
       sum(value)::VARCHAR::DOUBLE / count(*) AS avg_value
FROM transactions GROUP BY ALL

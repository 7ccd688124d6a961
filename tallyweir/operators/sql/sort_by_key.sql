SELECT strftime(utc_day, '%m %y') AS month, sum(value) AS total_value FROM transactions
GROUP BY ALL ORDER BY month

SELECT strftime(utc_day, '%m %Y') AS month, count(*) AS tx_count FROM transactions GROUP BY ALL

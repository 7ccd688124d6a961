SELECT from_address, count(*) AS tx_count FROM transactions GROUP BY ALL

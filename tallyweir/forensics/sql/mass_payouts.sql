SELECT from_address, utc_day, value, count(DISTINCT to_address) AS recipient_count,
       min(block_timestamp) AS first_sent, max(block_timestamp) AS last_sent
FROM transfers GROUP BY ALL HAVING recipient_count >= 10

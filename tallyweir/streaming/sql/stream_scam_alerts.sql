SELECT address, scam_id, line_id, count(*) OVER so_far AS transfer_count,
       sum(value) OVER so_far AS total_value
FROM transfers
JOIN (SELECT address, min(scam_id) AS scam_id FROM reports GROUP BY 1) ON address = to_address
WINDOW so_far AS (PARTITION BY address ORDER BY delivered_at, line_id)
QUALIFY total_value >= 10000000000000000000 AND total_value - value < 10000000000000000000

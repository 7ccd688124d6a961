SELECT category, sum(value) AS total_value FROM scam_pairs
GROUP BY ALL ORDER BY total_value DESC, category LIMIT 10

SELECT scam_id, sum(value) AS total_value FROM scam_pairs
GROUP BY ALL ORDER BY total_value DESC, scam_id LIMIT 10

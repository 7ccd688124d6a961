SELECT month, sum(value) AS total_value FROM scam_pairs WHERE category = 'Scamming'
GROUP BY ALL ORDER BY month

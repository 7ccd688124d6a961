SELECT month, sum(value) AS total_value FROM scam_pairs WHERE category = 'Fake ICO'
GROUP BY ALL ORDER BY month

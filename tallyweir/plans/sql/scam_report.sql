SELECT 'top_scams' AS result_name,
       row_number() OVER (ORDER BY sum(value) DESC, scam_id)::INTEGER AS row_no,
       scam_id, NULL::VARCHAR AS month, sum(value) AS total_value
FROM scam_pairs GROUP BY scam_id QUALIFY row_no <= 10
UNION ALL
SELECT 'monthly_' || replace(lower(category), ' ', '_') || '_value',
       row_number() OVER (PARTITION BY category ORDER BY month)::INTEGER,
       NULL, month, sum(value)
FROM scam_pairs WHERE category IN ('Scamming', 'Phishing', 'Fake ICO') GROUP BY category, month

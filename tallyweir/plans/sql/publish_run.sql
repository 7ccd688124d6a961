SELECT 'monthly_tx_count' AS result_name, strftime(utc_day, '%m %Y') AS item,
       count(*)::DECIMAL(38, 0) AS amount, NULL::DOUBLE AS avg_value, NULL::BIGINT AS row_count
FROM transactions GROUP BY 2
UNION ALL
SELECT 'monthly_avg_value', strftime(utc_day, '%m %Y'), NULL,
       sum(value)::VARCHAR::DOUBLE / count(*), NULL
FROM transactions GROUP BY 2
UNION ALL
(SELECT 'top_contracts', address, sum(value), NULL, NULL
 FROM contract_pairs GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10)
UNION ALL
(SELECT 'top_miners', miner, sum(size)::DECIMAL(38, 0), NULL, NULL
 FROM sized_blocks GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10)
UNION ALL
SELECT 'block_hex_overhead', field, sum(hex_chars)::DECIMAL(38, 0), NULL, count(*)
FROM block_hex_fields GROUP BY 2
UNION ALL
(SELECT 'top_scams', scam_id::VARCHAR, sum(value), NULL, NULL
 FROM scam_pairs GROUP BY scam_id ORDER BY 3 DESC, scam_id LIMIT 10)
UNION ALL
SELECT 'monthly_' || replace(lower(category), ' ', '_') || '_value', month, sum(value), NULL, NULL
FROM scam_pairs WHERE category IN ('Scamming', 'Phishing', 'Fake ICO') GROUP BY category, month
UNION ALL
(SELECT 'top_scam_categories', category, sum(value), NULL, NULL
 FROM scam_pairs GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10)

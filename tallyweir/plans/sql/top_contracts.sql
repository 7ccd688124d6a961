SELECT address, sum(value) AS total_value FROM contract_pairs
GROUP BY ALL ORDER BY total_value DESC, address LIMIT 10

WITH calls AS (SELECT * FROM scam_transactions WHERE to_address IN (SELECT address FROM contracts)),
leaders AS (
    SELECT address FROM contract_pairs GROUP BY 1 ORDER BY sum(value) DESC, address LIMIT 10
),
months AS (
    SELECT month_start, sum(gas)::VARCHAR::DOUBLE / count(*) AS all_contracts_avg_gas
    FROM calls GROUP BY 1
)
SELECT address, month_start, count(*) AS call_count,
       sum(gas)::VARCHAR::DOUBLE / count(*) AS avg_gas, all_contracts_avg_gas
FROM calls JOIN leaders ON address = to_address JOIN months USING (month_start)
GROUP BY ALL

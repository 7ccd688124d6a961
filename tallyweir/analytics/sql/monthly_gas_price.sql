SELECT month_start, count(*) AS tx_count,
       sum(gas_price)::VARCHAR::DOUBLE / count(*) AS avg_gas_price,
       list(gas_price ORDER BY gas_price)[(count(*) + 1) // 2] AS median_gas_price,
       sum(gas)::VARCHAR::DOUBLE / count(*) AS avg_gas
FROM priced_transactions GROUP BY 1

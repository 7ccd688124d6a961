WITH members AS (
    SELECT DISTINCT bytecode, address FROM contracts WHERE address <> '' AND length(bytecode) > 2
)
SELECT sha256(bytecode) AS code_sha256, count(DISTINCT address) AS address_count,
       min(address) AS first_address, count(value) AS tx_count,
       coalesce(sum(value), 0) AS total_value
FROM members LEFT JOIN transactions ON address = to_address
GROUP BY bytecode HAVING address_count >= 2

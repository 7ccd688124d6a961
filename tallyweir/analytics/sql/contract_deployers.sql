WITH created AS (
    SELECT address, from_address AS deployer, hash AS creation_hash
    FROM contracts c JOIN transactions t ON t.block_number = c.block_number AND input = bytecode
    WHERE to_address = '' AND from_address <> '' AND length(bytecode) > 2
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY delivered_at, t.line_id) = 1
),
received AS (SELECT to_address AS address, sum(value) AS total FROM transactions GROUP BY 1)
SELECT address, coalesce(total, 0) AS received_value, deployer, creation_hash,
       CASE WHEN deployer IS NOT NULL THEN count(*) OVER siblings END AS deployer_contracts,
       CASE WHEN deployer IS NOT NULL THEN sum(coalesce(total, 0)) OVER siblings END
           AS deployer_value
FROM (SELECT DISTINCT address FROM contracts WHERE address <> '')
LEFT JOIN received USING (address)
LEFT JOIN created USING (address)
WINDOW siblings AS (PARTITION BY deployer)

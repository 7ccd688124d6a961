WITH sent AS (
    SELECT translate(trim(from_address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS from_address, nonce
    FROM transaction_fields WHERE width = 15
),
neighbours AS (
    SELECT from_address, nonce AS low,
           lead(nonce) OVER (PARTITION BY from_address ORDER BY nonce) AS high
    FROM sent WHERE from_address <> '' AND nonce >= 0
)
SELECT from_address, low + 1 AS first_missing, high - 1 AS last_missing,
       high - low - 1 AS missing_count
FROM neighbours WHERE high - low > 1

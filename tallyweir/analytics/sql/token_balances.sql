WITH kept AS (
    SELECT * FROM transactions WHERE hash <> ''
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY delivered_at DESC, line_id DESC) = 1
),
calls AS MATERIALIZED (
    SELECT to_address AS token, from_address, lower(input) AS input FROM kept
    WHERE from_address <> '' AND regexp_full_match(input, '0x[0-9a-fA-F]{136}')
      AND to_address IN (SELECT address FROM contracts WHERE is_token AND address <> '')
      -- The amount is below 10^38.
      AND lower(input[75:]) < lpad('4b3b4ca85a86c47a098a224000000000', 64, '0')
),
moves AS (
    SELECT token, from_address, '0x' || input[35:74] AS to_address,
           (('0x' || input[107:122])::UBIGINT::HUGEINT << 64)
               + ('0x' || input[123:138])::UBIGINT AS amount
    FROM calls
)
SELECT token, holder, sum(received)::DECIMAL(38, 0) AS received_amount,
       sum(sent)::DECIMAL(38, 0) AS sent_amount, sum(received - sent)::DECIMAL(38, 0) AS net_balance
FROM (SELECT token, to_address AS holder, amount AS received, 0 AS sent FROM moves
      UNION ALL SELECT token, from_address, 0, amount FROM moves)
GROUP BY 1, 2

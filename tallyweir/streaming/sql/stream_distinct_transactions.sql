SELECT hash, line_id, from_address, to_address, value, block_timestamp
FROM transactions WHERE hash <> ''
QUALIFY row_number() OVER (PARTITION BY hash ORDER BY delivered_at, line_id) = 1

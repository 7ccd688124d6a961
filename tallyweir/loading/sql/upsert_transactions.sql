SELECT hash, line_id, block_hash, from_address, to_address, value, block_timestamp,
       min(delivered_at) OVER (PARTITION BY hash) AS first_delivered_at
FROM transactions WHERE hash <> ''
QUALIFY row_number() OVER (PARTITION BY hash ORDER BY delivered_at DESC, line_id DESC) = 1

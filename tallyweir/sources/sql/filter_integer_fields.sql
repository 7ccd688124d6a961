SELECT line_id, value, block_timestamp
FROM transaction_fields WHERE value IS NOT NULL AND block_timestamp IS NOT NULL

SELECT line_id, to_address, value, gas, block_timestamp FROM transaction_fields

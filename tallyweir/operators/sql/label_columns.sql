SELECT line_id, field, hex_chars FROM block_hex_fields

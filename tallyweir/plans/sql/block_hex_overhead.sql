SELECT field, sum(hex_chars)::BIGINT AS hex_chars, count(*) AS row_count
FROM block_hex_fields GROUP BY field

SELECT row_number() OVER (ORDER BY block_timestamp, line_id)::INTEGER AS row_no,
       line_id, hash, to_address, value, block_timestamp
FROM transactions QUALIFY row_no <= 100

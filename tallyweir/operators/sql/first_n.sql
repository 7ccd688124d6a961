SELECT row_number() OVER (ORDER BY number, line_id)::INTEGER AS row_no, line_id, number, hash
FROM blocks WHERE number IS NOT NULL
QUALIFY row_no <= 50

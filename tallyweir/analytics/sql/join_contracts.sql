SELECT tx_line_id, contract_line_id, address, value, length(bytecode)::INTEGER - 2 AS code_chars
FROM contract_pairs

SELECT line_id, string_split(line, ',')[7] AS to_address FROM transaction_lines

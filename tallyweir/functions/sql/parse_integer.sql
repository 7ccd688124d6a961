SELECT line_id, string_split(line, ',')[8] AS value_text, value FROM transaction_fields

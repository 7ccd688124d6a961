SELECT line_id, line FROM transaction_lines WHERE len(string_split(line, ',')) = 15

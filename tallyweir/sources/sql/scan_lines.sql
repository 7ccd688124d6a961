SELECT line FROM transaction_lines WHERE line IS NOT NULL

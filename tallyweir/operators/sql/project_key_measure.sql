SELECT to_address, value FROM transactions

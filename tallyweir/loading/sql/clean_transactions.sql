SELECT * EXCLUDE (delivered_at, line, utc_day) FROM transactions

SELECT * EXCLUDE (delivered_at, line, month_start, utc_day) FROM scam_transactions

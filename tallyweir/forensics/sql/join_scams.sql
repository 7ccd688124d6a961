SELECT * EXCLUDE (month_start) FROM scam_pairs

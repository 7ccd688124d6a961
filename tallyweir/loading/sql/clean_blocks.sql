SELECT * EXCLUDE (delivered_at) FROM blocks

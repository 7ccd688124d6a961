SELECT * EXCLUDE (delivered_at) FROM sized_blocks

SELECT t.line_id AS tx_line_id, b.line_id AS block_line_id, block_hash, miner, value
FROM transactions t JOIN sized_blocks b ON b.hash = block_hash
WHERE block_hash <> '' AND abs(epoch_us(t.delivered_at) - epoch_us(b.delivered_at)) <= 86400000000

SELECT miner, sum(size)::BIGINT AS total_size FROM sized_blocks
GROUP BY ALL ORDER BY total_size DESC, miner

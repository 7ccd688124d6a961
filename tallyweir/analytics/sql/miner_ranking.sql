WITH miners AS (
    SELECT miner, count(*) AS block_count, sum(size)::BIGINT AS total_size
    FROM sized_blocks GROUP BY 1
)
SELECT miner, row_number() OVER ranking AS rank_no, block_count, total_size,
       total_size / nullif(sum(total_size) OVER (), 0) AS size_share,
       sum(total_size) OVER ranking / nullif(sum(total_size) OVER (), 0) AS cumulative_share
FROM miners
WINDOW ranking AS (ORDER BY total_size DESC, miner)

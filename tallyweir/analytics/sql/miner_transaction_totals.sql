WITH kept AS (
    SELECT hash AS block_hash, last(miner ORDER BY delivered_at, line_id) AS miner
    FROM sized_blocks WHERE hash <> '' GROUP BY hash
)
SELECT miner, count(DISTINCT block_hash) AS block_count,
       count(*) FILTER (value IS NULL) AS empty_block_count,
       count(value) AS tx_count,
       coalesce(sum(value), 0) AS total_value,
       coalesce(sum(gas::HUGEINT * gas_price), 0)::DECIMAL(38, 0) AS offered_fees
FROM kept LEFT JOIN priced_transactions USING (block_hash)
GROUP BY 1

WITH declared AS (
    SELECT hash AS block_hash,
           last(transaction_count ORDER BY delivered_at, line_id) AS declared_count
    FROM blocks WHERE transaction_count IS NOT NULL GROUP BY hash
)
SELECT block_hash, declared_count, count(DISTINCT nullif(hash, '')) AS found_count,
       CASE WHEN declared_count IS NULL THEN 'missing_block'
            WHEN found_count < declared_count THEN 'too_few' ELSE 'too_many' END AS problem
FROM declared FULL JOIN transactions USING (block_hash)
WHERE block_hash <> ''
GROUP BY 1, 2 HAVING found_count IS DISTINCT FROM declared_count

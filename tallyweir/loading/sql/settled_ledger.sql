WITH RECURSIVE kept AS (
    SELECT * FROM blocks WHERE number IS NOT NULL AND hash <> ''
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY delivered_at DESC, line_id DESC) = 1
),
parents AS (
    SELECT child.hash, parent.hash AS parent
    FROM kept child
    JOIN kept parent
        ON parent.hash = child.parent_hash AND parent.number = child.number::HUGEINT - 1
),
leads_to(hash, tip_number, tip_hash) AS (
    SELECT hash, number, hash FROM kept WHERE hash NOT IN (SELECT parent FROM parents)
    UNION ALL
    SELECT parent, tip_number, tip_hash FROM leads_to JOIN parents USING (hash)
),
winners AS (
    SELECT hash AS block_hash, miner, tip_number - number + 1 AS confirmations
    FROM leads_to JOIN kept USING (hash)
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY tip_number DESC, tip_hash) = 1
),
judged AS (
    SELECT *, CASE WHEN confirmations IS NOT NULL THEN 1
                   WHEN block_hash IN (SELECT hash FROM kept) THEN 3 ELSE 2 END AS standing
    FROM transactions LEFT JOIN winners USING (block_hash) WHERE hash <> ''
)
SELECT hash, ['confirmed', 'unconfirmed', 'orphaned'][standing] AS status, line_id, block_hash,
       from_address, to_address, value, block_timestamp, miner, confirmations
FROM judged
QUALIFY row_number() OVER (PARTITION BY hash ORDER BY standing, delivered_at DESC, line_id DESC) = 1

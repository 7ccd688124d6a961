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
main_branch(hash) AS (
    SELECT first(hash ORDER BY tip_number DESC, tip_hash) FROM leads_to JOIN kept USING (hash)
    GROUP BY number
)
SELECT miner,
       count(*) FILTER (on_main) AS main_block_count,
       coalesce(sum(size) FILTER (on_main), 0)::BIGINT AS main_size,
       count(*) FILTER (NOT on_main) AS lost_block_count,
       coalesce(sum(size) FILTER (NOT on_main), 0)::BIGINT AS lost_size
FROM (SELECT *, hash IN (SELECT hash FROM main_branch) AS on_main FROM kept)
GROUP BY 1

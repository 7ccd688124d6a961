WITH RECURSIVE kept AS (
    SELECT hash, number, parent_hash FROM blocks WHERE number IS NOT NULL AND hash <> ''
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY delivered_at DESC, line_id DESC) = 1
),
parents AS (
    SELECT child.hash, parent.hash AS parent
    FROM kept child
    JOIN kept parent
        ON parent.hash = child.parent_hash AND parent.number = child.number::HUGEINT - 1
),
rooted(hash, root_hash) AS (
    SELECT hash, hash FROM kept ANTI JOIN parents USING (hash)
    UNION ALL
    SELECT parents.hash, root_hash FROM rooted JOIN parents ON parent = rooted.hash
),
main_branch(hash) AS (
    SELECT first(hash ORDER BY number DESC, hash) FROM rooted JOIN kept USING (hash)
    GROUP BY root_hash
    UNION ALL
    SELECT parent FROM main_branch JOIN parents USING (hash)
)
SELECT hash, number, root_hash, hash IN (SELECT hash FROM main_branch) AS on_main_branch
FROM kept JOIN rooted USING (hash)

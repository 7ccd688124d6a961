WITH neighbours AS (
    SELECT number::HUGEINT AS low, lead(number) OVER (ORDER BY number) AS high
    FROM blocks WHERE number IS NOT NULL
)
SELECT (low + 1)::BIGINT AS first_missing, high - 1 AS last_missing,
       (high - low - 1)::BIGINT AS missing_count
FROM neighbours WHERE high - low > 1

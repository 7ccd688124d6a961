WITH flagged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM distinct_transfers back
        WHERE back.from_address = t.to_address AND back.to_address = t.from_address
          AND back.value = t.value AND abs(back.block_timestamp - t.block_timestamp) <= 86400
    ) AS is_mirrored
    FROM distinct_transfers t
)
SELECT least(from_address, to_address) AS address_a,
       greatest(from_address, to_address) AS address_b,
       count(*) FILTER (is_mirrored) AS mirrored_count,
       sum(value) FILTER (is_mirrored) AS mirrored_value, sum(value) AS total_value
FROM flagged GROUP BY 1, 2 HAVING mirrored_count > 0

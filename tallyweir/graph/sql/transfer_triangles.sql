WITH links AS (
    SELECT from_address AS src, to_address AS dst, sum(value) AS weight
    FROM distinct_transfers GROUP BY ALL
)
SELECT ab.src AS address_a, bc.src AS address_b, ca.src AS address_c,
       least(ab.weight, bc.weight, ca.weight) AS ring_value
FROM links ab JOIN links bc ON bc.src = ab.dst JOIN links ca ON ca.src = bc.dst AND ca.dst = ab.src
WHERE ab.src < bc.src AND ab.src < ca.src

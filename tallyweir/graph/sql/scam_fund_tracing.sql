WITH RECURSIVE trail_ends(address, reached, via) AS (
    SELECT to_address, block_timestamp, from_address FROM transfers
    WHERE from_address IN (SELECT address FROM reports)
    UNION
    SELECT to_address, block_timestamp, from_address
    FROM trail_ends JOIN transfers ON from_address = address AND block_timestamp >= reached
)
SELECT address, min(reached) AS first_reached, first(via ORDER BY reached, via) AS via_address
FROM trail_ends WHERE address NOT IN (SELECT address FROM reports) GROUP BY 1

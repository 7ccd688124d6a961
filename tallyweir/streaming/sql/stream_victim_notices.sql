WITH paid AS (
    SELECT * FROM transfers
    QUALIFY row_number() OVER (
        PARTITION BY from_address, to_address ORDER BY delivered_at, line_id) = 1
),
reported AS (
    SELECT * FROM reports
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY delivered_at, line_id) = 1
)
SELECT from_address AS payer, address, paid.line_id AS tx_line_id, value, scam_id, category,
       greatest(paid.delivered_at, reported.delivered_at) AS noticed_at,
       reported.delivered_at > paid.delivered_at AS is_retroactive
FROM paid JOIN reported ON address = to_address

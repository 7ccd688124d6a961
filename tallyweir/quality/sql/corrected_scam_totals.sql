WITH spellings AS (
    SELECT address, translate(trim(address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                              'abcdefghijklmnopqrstuvwxyz') AS plain_address
    FROM (SELECT address FROM reports UNION SELECT to_address FROM distinct_transfers)
),
listings AS (SELECT DISTINCT scam_id, plain_address FROM reports JOIN spellings USING (address)),
payments AS (
    SELECT plain_address, value FROM distinct_transfers JOIN spellings ON address = to_address
    WHERE plain_address <> ''
)
SELECT scam_id, coalesce(sum(value), 0) AS total_value
FROM listings LEFT JOIN payments USING (plain_address)
GROUP BY 1

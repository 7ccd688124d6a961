WITH standing AS (
    SELECT month_start, value, status
    FROM distinct_transfers t
    LEFT JOIN reports r
        ON address = to_address AND epoch_us(r.delivered_at) <= block_timestamp * 1000000
    WHERE to_address IN (SELECT address FROM reports)
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY r.delivered_at DESC, r.line_id DESC) = 1
)
SELECT month_start, status IS NOT NULL AS was_reported, coalesce(status, '') AS status,
       count(*) AS payment_count, sum(value) AS total_value
FROM standing GROUP BY 1, 2, 3

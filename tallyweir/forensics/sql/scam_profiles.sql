WITH payments AS (
    SELECT *, sum(value) OVER (PARTITION BY scam_id, month_start) AS month_value
    FROM (SELECT DISTINCT scam_id, address FROM reports)
    LEFT JOIN distinct_transfers ON address = to_address
)
SELECT scam_id, count(DISTINCT nullif(address, '')) AS address_count,
       count(value) AS payment_count, count(DISTINCT from_address) AS payer_count,
       coalesce(sum(value), 0) AS total_value,
       min(block_timestamp) AS first_paid, max(block_timestamp) AS last_paid,
       first(month_start ORDER BY month_value DESC NULLS LAST, month_start) AS peak_month
FROM payments GROUP BY 1

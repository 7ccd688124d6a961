WITH months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
           AS month_start
    FROM transactions
),
totals AS (
    SELECT month_start, count(value) AS tx_count, coalesce(sum(value), 0) AS total_value,
           sum(value)::VARCHAR::DOUBLE / count(value) AS avg_value,
           count(DISTINCT nullif(from_address, '')) AS sender_count,
           count(DISTINCT nullif(to_address, '')) AS recipient_count
    FROM months LEFT JOIN transactions USING (month_start) GROUP BY 1
)
SELECT this.*, (this.tx_count - previous.tx_count) / nullif(previous.tx_count, 0) AS count_growth
FROM totals this
LEFT JOIN totals previous ON previous.month_start + INTERVAL 1 MONTH = this.month_start

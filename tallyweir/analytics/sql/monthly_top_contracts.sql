WITH ranked AS (
    SELECT month_start,
           row_number() OVER (
               PARTITION BY month_start ORDER BY sum(value) DESC, address) AS rank_no,
           address, sum(value) AS total_value
    FROM contract_pairs GROUP BY month_start, address
)
SELECT this.*, previous.rank_no AS previous_rank_no
FROM ranked this
LEFT JOIN ranked previous
    ON previous.address = this.address
    AND previous.month_start + INTERVAL 1 MONTH = this.month_start
WHERE this.rank_no <= 10

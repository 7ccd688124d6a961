WITH added AS (
    SELECT year(make_timestamp(epoch_us(delivered_at)))::INTEGER AS batch_year,
           strftime(utc_day, '%m %Y') AS month, count(*) AS added_count, sum(value) AS added_value
    FROM transactions GROUP BY ALL
)
SELECT batch_year, month, added_count,
       (sum(added_count) OVER so_far)::BIGINT AS tx_count,
       sum(added_value) OVER so_far AS total_value,
       total_value::VARCHAR::DOUBLE / tx_count AS avg_value
FROM added
WINDOW so_far AS (PARTITION BY month ORDER BY batch_year)

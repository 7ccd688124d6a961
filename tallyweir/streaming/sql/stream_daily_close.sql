WITH judged AS (
    SELECT utc_day, value,
           make_timestamp(epoch_us(delivered_at)) >= utc_day + INTERVAL 25 HOUR AS is_late
    FROM transactions
)
SELECT utc_day,
       count(*) FILTER (NOT is_late) AS on_time_count,
       coalesce(sum(value) FILTER (NOT is_late), 0) AS on_time_value,
       count(*) FILTER (is_late) AS late_count,
       coalesce(sum(value) FILTER (is_late), 0) AS late_value
FROM judged GROUP BY 1

WITH paused AS (
    SELECT from_address, block_timestamp, value,
           block_timestamp - lag(block_timestamp) OVER sender AS pause
    FROM transactions WHERE from_address <> ''
    WINDOW sender AS (PARTITION BY from_address ORDER BY block_timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER sender AS session_no FROM paused
    WINDOW sender AS (PARTITION BY from_address ORDER BY block_timestamp)
)
SELECT from_address, min(block_timestamp) AS session_start, max(block_timestamp) AS session_end,
       count(*) AS tx_count, sum(value) AS total_value
FROM numbered GROUP BY from_address, session_no

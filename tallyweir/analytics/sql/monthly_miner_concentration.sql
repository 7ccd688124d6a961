WITH miners AS (
    SELECT date_trunc('month', make_timestamp("timestamp" * 1000000))::DATE AS month_start,
           miner, sum(size) AS weight
    FROM blocks WHERE size > 0 AND "timestamp" IS NOT NULL GROUP BY ALL
),
stacked AS (
    SELECT *, sum(weight) OVER (PARTITION BY month_start) AS month_weight,
           sum(weight) OVER (PARTITION BY month_start ORDER BY weight DESC, miner) - weight AS ahead
    FROM miners
)
SELECT month_start, count(*) AS miner_count, sum(weight)::BIGINT AS total_size,
       first(miner ORDER BY weight DESC, miner) AS top_miner,
       max(weight) / sum(weight) AS top_share,
       count(*) FILTER (2 * ahead <= month_weight) AS majority_count
FROM stacked GROUP BY 1

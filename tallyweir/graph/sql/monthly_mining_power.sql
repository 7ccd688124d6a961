WITH kept AS (
    SELECT * FROM blocks WHERE number IS NOT NULL AND hash <> ''
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY delivered_at DESC, line_id DESC) = 1
),
steps AS (
    SELECT child."timestamp", child.difficulty, child."timestamp" - parent."timestamp" AS seconds
    FROM kept child
    JOIN kept parent
        ON parent.hash = child.parent_hash AND parent.number = child.number::HUGEINT - 1
)
SELECT date_trunc('month', make_timestamp("timestamp" * 1000000))::DATE AS month_start,
       count(*) AS step_count, avg(seconds) AS avg_interval, max(seconds) AS max_interval,
       CASE WHEN sum(seconds) > 0 THEN sum(difficulty)::VARCHAR::DOUBLE / sum(seconds) END
           AS work_per_second
FROM steps WHERE seconds IS NOT NULL AND difficulty IS NOT NULL GROUP BY 1

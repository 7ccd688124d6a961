SELECT date_trunc('month', make_timestamp("timestamp" * 1000000))::DATE AS month_start, field,
       count(*) AS block_count, sum(hex_chars)::BIGINT AS hex_chars,
       sum(hex_chars) / 2 AS saved_bytes, saved_bytes / nullif(sum(size), 0) AS size_share
FROM block_hex_fields WHERE size IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2

WITH changes AS (
    SELECT * FROM reports
    WINDOW listing AS (PARTITION BY scam_id, address ORDER BY delivered_at, line_id)
    QUALIFY lag([category, status]) OVER listing IS DISTINCT FROM [category, status]
)
SELECT scam_id, address, (row_number() OVER listing)::INTEGER AS version_no, category, status,
       delivered_at AS valid_from, lead(delivered_at) OVER listing AS valid_to
FROM changes
WINDOW listing AS (PARTITION BY scam_id, address ORDER BY delivered_at, line_id)

WITH fields AS (
    SELECT export_name, unnest(range(len(f)))::INTEGER AS field_no, unnest(f) AS field
    FROM split_lines
    WHERE (export_name, len(f)) IN
          (('transactions', 15), ('contracts', 6), ('blocks', 19), ('scams', 8))
)
SELECT export_name, field_no, count(*) AS line_count,
       count(*) FILTER (field = '') AS empty_count,
       count(DISTINCT field) AS distinct_count,
       sum(length(field))::BIGINT AS total_chars,
       max(length(field))::INTEGER AS max_chars
FROM fields GROUP BY ALL

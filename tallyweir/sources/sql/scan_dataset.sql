SELECT export_name, len(f)::INTEGER AS field_count, count(*) AS line_count,
       sum(length(line))::BIGINT AS char_count
FROM split_lines WHERE line IS NOT NULL
GROUP BY ALL

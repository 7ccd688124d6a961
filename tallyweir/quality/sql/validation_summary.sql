WITH rules(rule_name, export_name, width, accepted) AS (
    SELECT 'transactions', 'transactions', 15, count(*) FROM transactions
    UNION ALL SELECT 'scam_transactions', 'transactions', 15, count(*) FROM scam_transactions
    UNION ALL SELECT 'contracts', 'contracts', 6, count(*) FROM contracts
    UNION ALL SELECT 'blocks', 'blocks', 19, count(*) FROM blocks
    UNION ALL SELECT 'sized_blocks', 'blocks', 19, count(*) FROM sized_blocks
    UNION ALL SELECT 'scams', 'scams', 8, count(*) FROM reports
)
SELECT rule_name, count(line_id) AS line_count,
       count(line_id) FILTER (len(f) IS DISTINCT FROM width) AS wrong_width,
       line_count - wrong_width - accepted AS not_integer,
       accepted
FROM rules LEFT JOIN split_lines USING (export_name)
GROUP BY rule_name, accepted

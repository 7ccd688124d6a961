SELECT export_name, line_id,
       CASE WHEN line IS NULL THEN 'null_line'
            WHEN len(f) <> CASE export_name WHEN 'transactions' THEN 15 WHEN 'contracts' THEN 6
                                            WHEN 'blocks' THEN 19 ELSE 8 END THEN 'field_count'
            WHEN export_name = 'transactions' THEN CASE
                WHEN TRY_CAST(n[8] AS DECIMAL(38, 0)) IS NULL THEN 'value'
                WHEN (n[12] BETWEEN -2208988800 AND 253402300799) IS NOT TRUE THEN 'block_timestamp'
                WHEN TRY_CAST(n[9] AS BIGINT) IS NULL THEN 'gas' END
            WHEN export_name = 'blocks' AND TRY_CAST(n[13] AS BIGINT) IS NULL THEN 'size'
            WHEN export_name = 'scams' AND TRY_CAST(n[1] AS BIGINT) IS NULL THEN 'scam_id'
       END AS reason,
       line
FROM split_lines WHERE reason IS NOT NULL

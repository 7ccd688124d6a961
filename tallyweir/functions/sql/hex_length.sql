SELECT line_id,
       length(sha3_uncles)::INTEGER - 2 AS sha3_uncles,
       length(logs_bloom)::INTEGER - 2 AS logs_bloom,
       length(transaction_root)::INTEGER - 2 AS transaction_root,
       length(state_root)::INTEGER - 2 AS state_root,
       length(receipts_root)::INTEGER - 2 AS receipts_root
FROM blocks

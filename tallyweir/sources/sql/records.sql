-- The typed records on which every other specification builds. Lists count from 1.
-- f holds a line's fields, and n the same fields as integers, null where they are none.
WITH split_lines AS NOT MATERIALIZED (
    SELECT *, string_split(line, ',') AS f,
           list_transform(string_split(line, ','), lambda field: CASE
               WHEN regexp_full_match(field, '[\t-\r ]*[+-]?[0-9]+(_[0-9]+)*[\t-\r ]*')
               THEN TRY_CAST(regexp_replace(field, '[\t-\r _]', '', 'g') AS HUGEINT) END) AS n
    FROM (SELECT 'transactions' AS export_name, * FROM transaction_lines
          UNION ALL SELECT 'contracts', * FROM contract_lines
          UNION ALL SELECT 'blocks', * FROM block_lines
          UNION ALL SELECT 'scams', * FROM scam_lines)
),
transaction_fields AS (
    SELECT line_id, delivered_at, line, len(f) AS width,
           f[1] AS hash,
           TRY_CAST(n[2] AS BIGINT) AS nonce,
           f[3] AS block_hash,
           TRY_CAST(n[4] AS BIGINT) AS block_number,
           TRY_CAST(n[5] AS BIGINT) AS transaction_index,
           f[6] AS from_address,
           f[7] AS to_address,
           TRY_CAST(n[8] AS DECIMAL(38, 0)) AS value,
           TRY_CAST(n[9] AS BIGINT) AS gas,
           TRY_CAST(n[10] AS BIGINT) AS gas_price,
           f[11] AS input,
           CASE WHEN n[12] BETWEEN -2208988800 AND 253402300799
                THEN n[12]::BIGINT END AS block_timestamp,
           TRY_CAST(n[13] AS BIGINT) AS max_fee_per_gas,
           TRY_CAST(n[14] AS BIGINT) AS max_priority_fee_per_gas,
           TRY_CAST(n[15] AS BIGINT) AS transaction_type
    FROM split_lines WHERE export_name = 'transactions'
),
transactions AS (
    SELECT * EXCLUDE (width),
           date_trunc('month', make_timestamp(block_timestamp * 1000000))::DATE AS month_start,
           make_timestamp(block_timestamp * 1000000)::DATE AS utc_day
    FROM transaction_fields WHERE width = 15 AND value IS NOT NULL AND block_timestamp IS NOT NULL
),
scam_transactions AS (SELECT * FROM transactions WHERE gas IS NOT NULL),
priced_transactions AS (SELECT * FROM scam_transactions WHERE gas_price IS NOT NULL),
transfers AS (
    SELECT * FROM transactions
    WHERE value > 0 AND from_address <> '' AND to_address NOT IN ('', from_address)
),
distinct_transfers AS (
    SELECT * FROM transfers WHERE hash <> ''
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY delivered_at DESC, line_id DESC) = 1
),
contracts AS (
    SELECT line_id, f[1] AS address, f[2] AS bytecode, f[3] AS function_sighashes,
           CASE lower(f[4]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_token,
           CASE lower(f[5]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_collectible,
           TRY_CAST(n[6] AS BIGINT) AS block_number
    FROM split_lines WHERE export_name = 'contracts' AND len(f) = 6
),
blocks AS (
    SELECT line_id, delivered_at,
           TRY_CAST(n[1] AS BIGINT) AS number,
           f[2] AS hash, f[3] AS parent_hash, f[4] AS nonce, f[5] AS sha3_uncles,
           f[6] AS logs_bloom, f[7] AS transaction_root, f[8] AS state_root,
           f[9] AS receipts_root, f[10] AS miner,
           TRY_CAST(n[11] AS DECIMAL(38, 0)) AS difficulty,
           TRY_CAST(n[12] AS DECIMAL(38, 0)) AS total_difficulty,
           TRY_CAST(n[13] AS BIGINT) AS size,
           f[14] AS extra_data,
           TRY_CAST(n[15] AS BIGINT) AS gas_limit,
           TRY_CAST(n[16] AS BIGINT) AS gas_used,
           CASE WHEN n[17] BETWEEN -2208988800 AND 253402300799
                THEN n[17]::BIGINT END AS "timestamp",
           TRY_CAST(n[18] AS BIGINT) AS transaction_count,
           TRY_CAST(n[19] AS BIGINT) AS base_fee_per_gas
    FROM split_lines WHERE export_name = 'blocks' AND len(f) = 19
),
sized_blocks AS (SELECT * FROM blocks WHERE size IS NOT NULL),
block_hex_fields AS (
    SELECT line_id, size, "timestamp", field, (length(digits) - 2)::INTEGER AS hex_chars
    FROM blocks UNPIVOT (
        digits FOR field IN (sha3_uncles, logs_bloom, transaction_root, state_root, receipts_root))
),
reports AS (
    SELECT line_id, delivered_at, TRY_CAST(n[1] AS BIGINT) AS scam_id,
           f[2] AS name, f[3] AS url, f[4] AS coin, f[5] AS category, f[6] AS subcategory,
           f[7] AS address, f[8] AS status
    FROM split_lines WHERE export_name = 'scams' AND len(f) = 8 AND scam_id IS NOT NULL
),
contract_pairs AS (
    SELECT t.line_id AS tx_line_id, c.line_id AS contract_line_id, address, value, month_start,
           bytecode
    FROM transactions t JOIN contracts c ON address = to_address
),
scam_pairs AS (
    SELECT t.line_id AS tx_line_id, r.line_id AS report_line_id, address,
           strftime(month_start, '%m %y') AS month, value, scam_id, category, month_start
    FROM scam_transactions t JOIN reports r ON address = to_address
)

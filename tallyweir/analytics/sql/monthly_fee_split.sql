WITH kept AS (
    SELECT hash AS block_hash, if(line LIKE '%,', 0, base_fee_per_gas) AS base_fee
    FROM blocks JOIN (SELECT line_id, line FROM block_lines) USING (line_id) WHERE hash <> ''
    QUALIFY row_number() OVER (PARTITION BY hash ORDER BY delivered_at DESC, line_id DESC) = 1
)
SELECT month_start, count(*) AS tx_count,
       sum(gas::HUGEINT * gas_price)::DECIMAL(38, 0) AS offered_fees,
       sum(if(base_fee IS NULL, gas::HUGEINT * gas_price, 0))::DECIMAL(38, 0) AS unattributed_fees,
       sum(gas::HUGEINT * coalesce(base_fee, 0))::DECIMAL(38, 0) AS base_fees,
       offered_fees - unattributed_fees - base_fees AS tips,
       tips::VARCHAR::DOUBLE / nullif(tips + base_fees, 0)::VARCHAR::DOUBLE AS tip_share
FROM priced_transactions LEFT JOIN kept USING (block_hash)
GROUP BY 1

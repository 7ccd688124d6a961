WITH latest AS (
    SELECT sent.hash AS out_hash, sent.from_address AS address, sent.value AS out_value,
           got.hash AS in_hash, got.value AS in_value,
           sent.block_timestamp - got.block_timestamp AS held_seconds
    FROM distinct_transfers sent JOIN distinct_transfers got ON got.to_address = sent.from_address
    WHERE held_seconds BETWEEN 1 AND 86400
    QUALIFY row_number() OVER (
        PARTITION BY out_hash ORDER BY held_seconds, in_value DESC, in_hash) = 1
)
SELECT * FROM latest
WHERE out_value::HUGEINT BETWEEN in_value::HUGEINT - in_value::HUGEINT // 10 AND in_value::HUGEINT

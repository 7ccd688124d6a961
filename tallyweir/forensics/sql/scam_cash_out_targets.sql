WITH cash_outs AS (
    SELECT * FROM distinct_transfers
    WHERE from_address IN (SELECT address FROM reports)
      AND to_address NOT IN (SELECT address FROM reports)
),
scam_counts AS (
    SELECT to_address, count(DISTINCT scam_id) AS scam_count
    FROM cash_outs JOIN reports ON address = from_address GROUP BY 1
),
incomes AS (SELECT to_address, sum(value) AS income FROM distinct_transfers GROUP BY 1)
SELECT to_address AS address, count(DISTINCT from_address) AS source_count, scam_count,
       sum(value) AS scam_value,
       sum(value)::VARCHAR::DOUBLE / income::VARCHAR::DOUBLE AS scam_share
FROM cash_outs JOIN scam_counts USING (to_address) JOIN incomes USING (to_address)
GROUP BY to_address, scam_count, income

WITH months AS (SELECT month_start, sum(value) AS moved FROM scam_transactions GROUP BY 1)
SELECT category, month_start, sum(value) AS total_value,
       sum(sum(value)) OVER (PARTITION BY category ORDER BY month_start) AS running_value,
       sum(value)::VARCHAR::DOUBLE / nullif(moved, 0)::VARCHAR::DOUBLE AS ledger_share
FROM scam_pairs JOIN months USING (month_start)
GROUP BY category, month_start, moved

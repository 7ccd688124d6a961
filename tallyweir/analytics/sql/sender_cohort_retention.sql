WITH members AS (
    SELECT from_address, min(month_start) AS cohort_month,
           count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM transactions WHERE from_address <> '' GROUP BY 1
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since,
       count(DISTINCT from_address) AS active_senders, cohort_size,
       active_senders / cohort_size AS retention
FROM members JOIN transactions USING (from_address)
GROUP BY 1, 2, 4

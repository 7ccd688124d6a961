WITH entries AS (
    SELECT to_address AS address, month_start AS booked, value::HUGEINT AS change
    FROM distinct_transfers
    UNION ALL SELECT from_address, month_start, -value::HUGEINT FROM distinct_transfers
),
months AS (
    SELECT unnest(generate_series(min(booked), max(booked), INTERVAL 1 MONTH))::DATE AS month_start
    FROM entries
),
holders AS (
    SELECT month_start, sum(change) AS balance FROM months JOIN entries ON booked <= month_start
    GROUP BY month_start, address HAVING balance > 0
),
ranked AS (
    SELECT *, row_number() OVER richest AS place, count(*) OVER (PARTITION BY month_start) AS n,
           balance - lead(balance, 1, balance) OVER richest AS gap
    FROM holders WINDOW richest AS (PARTITION BY month_start ORDER BY balance DESC)
)
SELECT month_start, count(balance) AS holder_count,
       coalesce(sum(balance), 0)::DECIMAL(38, 0) AS held_value,
       fsum(gap::DOUBLE * place * (n - place)) / count(balance) / sum(balance)::DOUBLE AS gini,
       (sum(balance) FILTER (place <= ceil(n / 100)))::DOUBLE / sum(balance)::DOUBLE
           AS top_percent_share
FROM months LEFT JOIN ranked USING (month_start) GROUP BY 1

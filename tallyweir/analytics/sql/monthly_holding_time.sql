WITH numbered AS (
    SELECT *,
           row_number() OVER (ORDER BY block_timestamp, transaction_index NULLS LAST, hash) AS place
    FROM distinct_transfers
),
totals AS (
    SELECT *, sum(got) OVER so_far AS received, sum(paid) OVER so_far AS sent
    FROM (SELECT to_address AS address, place, block_timestamp, month_start, value::HUGEINT AS got,
                 0::HUGEINT AS paid FROM numbered
          UNION ALL
          SELECT from_address, place, block_timestamp, month_start, 0, value::HUGEINT FROM numbered)
    WINDOW so_far AS (PARTITION BY address ORDER BY place)
),
drawn AS (
    SELECT *, sent - greatest(0, max(sent - received) OVER (PARTITION BY address ORDER BY place))
                  AS drawn_to
    FROM totals WHERE paid > 0
),
spends AS (
    SELECT *, lag(drawn_to, 1, 0) OVER (PARTITION BY address ORDER BY place) AS drawn_from
    FROM drawn
),
held AS (
    SELECT s.month_start,
           fsum((least(drawn_to, r.received) - greatest(drawn_from, r.received - r.got))::DOUBLE
                * (s.block_timestamp - r.block_timestamp)) AS value_seconds
    FROM spends s JOIN totals r ON r.address = s.address AND r.got > 0
        AND r.received > drawn_from AND r.received - r.got < drawn_to
    GROUP BY 1
)
SELECT month_start, sum(drawn_to - drawn_from)::DECIMAL(38, 0) AS funded_value,
       sum(paid - drawn_to + drawn_from)::DECIMAL(38, 0) AS unfunded_value,
       any_value(value_seconds) / nullif(sum(drawn_to - drawn_from), 0)::DOUBLE / 86400
           AS avg_days_held
FROM spends LEFT JOIN held USING (month_start) GROUP BY 1

WITH entries AS (
    SELECT to_address AS address, utc_day, value AS received, 0 AS sent FROM distinct_transfers
    UNION ALL SELECT from_address, utc_day, 0, value FROM distinct_transfers
)
SELECT address, utc_day, sum(received) AS received_value, sum(sent) AS sent_value,
       sum(sum(received) - sum(sent)) OVER (PARTITION BY address ORDER BY utc_day) AS net_balance
FROM entries GROUP BY 1, 2

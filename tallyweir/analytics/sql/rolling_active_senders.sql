WITH sent AS (
    SELECT DISTINCT from_address, utc_day AS sent_on FROM transactions WHERE from_address <> ''
),
days AS (
    SELECT unnest(generate_series(min(sent_on), max(sent_on), INTERVAL 1 DAY))::DATE AS utc_day
    FROM sent
)
SELECT utc_day,
       count(DISTINCT from_address) FILTER (sent_on = utc_day) AS senders_1d,
       count(DISTINCT from_address) FILTER (sent_on > utc_day - 7) AS senders_7d,
       count(DISTINCT from_address) AS senders_30d
FROM days LEFT JOIN sent ON sent_on <= utc_day AND sent_on > utc_day - 30
GROUP BY 1

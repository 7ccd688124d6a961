WITH recipients AS (SELECT utc_day, to_address, count(*) AS n FROM transactions GROUP BY ALL),
days AS (
    SELECT utc_day, sum(n)::BIGINT AS tx_count,
           first(to_address ORDER BY n DESC, to_address) AS top_recipient,
           max(n) AS top_recipient_count
    FROM recipients GROUP BY 1
),
compared AS (
    SELECT *, (SELECT coalesce(sum(tx_count), 0) FROM days earlier
               WHERE earlier.utc_day BETWEEN this.utc_day - 28 AND this.utc_day - 1) AS recent
    FROM days this
)
SELECT utc_day, tx_count, recent / 28 AS baseline, top_recipient, top_recipient_count
FROM compared
WHERE utc_day >= (SELECT min(utc_day) + 28 FROM days) AND tx_count * 14 > recent

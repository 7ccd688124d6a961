WITH classified AS (
    SELECT year(utc_day)::VARCHAR AS year_label, value,
           CASE WHEN to_address = '' THEN 'creation'
                WHEN to_address IN (SELECT address FROM reports) THEN 'scam'
                WHEN to_address IN (SELECT address FROM contracts) THEN 'contract'
                ELSE 'other' END AS recipient_kind
    FROM transactions
)
SELECT coalesce(year_label, 'all') AS period, coalesce(recipient_kind, 'all') AS kind,
       count(*) AS tx_count, sum(value) AS total_value
FROM classified GROUP BY CUBE (year_label, recipient_kind) HAVING count(*) > 0

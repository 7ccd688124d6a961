WITH spellings AS (
    SELECT address, address IN (SELECT address FROM reports) AS is_match,
           translate(trim(address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS plain_address
    FROM (SELECT address FROM reports UNION SELECT to_address FROM scam_transactions)
)
SELECT plain_address,
       count(*) FILTER (is_match) AS matched_count,
       coalesce(sum(value) FILTER (is_match), 0) AS matched_value,
       count(*) FILTER (NOT is_match) AS missed_count,
       sum(value) FILTER (NOT is_match) AS missed_value
FROM scam_transactions JOIN spellings ON address = to_address
WHERE plain_address <> '' AND plain_address IN (SELECT plain_address FROM spellings WHERE is_match)
GROUP BY 1 HAVING missed_count > 0

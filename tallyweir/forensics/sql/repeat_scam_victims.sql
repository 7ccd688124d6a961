WITH payments AS (
    SELECT from_address AS victim, to_address AS address, value FROM distinct_transfers
    WHERE to_address IN (SELECT address FROM reports)
      AND from_address NOT IN (SELECT address FROM reports)
),
categories AS (
    SELECT victim, count(DISTINCT category) AS category_count
    FROM payments JOIN reports USING (address) GROUP BY 1
)
SELECT victim, count(DISTINCT address) AS address_count, category_count,
       count(*) AS payment_count, sum(value) AS lost_value
FROM payments JOIN categories USING (victim)
GROUP BY 1, 3 HAVING address_count >= 2

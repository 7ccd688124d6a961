WITH audiences AS (
    SELECT to_address, from_address, count(*) OVER (PARTITION BY to_address) AS size
    FROM transactions
    WHERE from_address <> '' AND to_address <> '' AND to_address IN (SELECT address FROM contracts)
    GROUP BY 1, 2
)
SELECT a.to_address AS address_a, b.to_address AS address_b, count(*) AS shared_senders,
       count(*) / (a.size + b.size - count(*)) AS overlap
FROM audiences a JOIN audiences b ON a.from_address = b.from_address AND a.to_address < b.to_address
GROUP BY 1, 2, a.size, b.size HAVING count(*) >= 3

WITH calls AS (
    SELECT to_address AS address,
           CASE WHEN length(input) >= 10 THEN left(input, 10) ELSE '' END AS selector,
           count(*) AS call_count, count(DISTINCT nullif(from_address, '')) AS sender_count,
           sum(value) AS total_value
    FROM transactions WHERE to_address <> '' AND to_address IN (SELECT address FROM contracts)
    GROUP BY 1, 2
)
SELECT *, selector <> '' AND EXISTS (
    SELECT 1 FROM contracts
    WHERE contracts.address = calls.address
      AND list_contains(string_split(function_sighashes, ';'), selector)) AS is_declared
FROM calls

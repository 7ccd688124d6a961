WITH listings AS (
    SELECT 'contracts' AS list_name, address, count(*) AS listing_count FROM contracts GROUP BY 2
    UNION ALL SELECT 'scams', address, count(*) FROM reports GROUP BY 2
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY line) AS copy_no FROM transactions)
SELECT list_name, address, listing_count, count(*) AS tx_count,
       count(DISTINCT line) AS distinct_tx_count,
       (sum(value)::HUGEINT * listing_count)::DECIMAL(38, 0) AS reported_value,
       sum(value) FILTER (copy_no = 1) AS once_value
FROM listings JOIN numbered ON address = to_address
WHERE list_name = 'contracts' OR gas IS NOT NULL
GROUP BY 1, 2, 3 HAVING listing_count > 1 OR tx_count > distinct_tx_count

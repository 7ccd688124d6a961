SELECT to_address AS address, row_number() OVER (ORDER BY sum(value) DESC, to_address) AS rank_no,
       count(*) AS tx_count, sum(value) AS total_value,
       sum(value)::VARCHAR::DOUBLE / count(*) AS avg_value
FROM transactions GROUP BY to_address

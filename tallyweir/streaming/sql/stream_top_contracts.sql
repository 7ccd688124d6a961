SELECT row_number() OVER (ORDER BY sum(value) DESC, address)::INTEGER AS rank_no,
       address, sum(value) AS total_value
FROM contract_pairs GROUP BY address QUALIFY rank_no <= 10

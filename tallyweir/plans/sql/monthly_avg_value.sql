-- Going through text gives the double nearest to the exact sum.
SELECT strftime(utc_day, '%m %Y') AS month, sum(value)::VARCHAR::DOUBLE / count(*) AS avg_value
FROM transactions GROUP BY ALL

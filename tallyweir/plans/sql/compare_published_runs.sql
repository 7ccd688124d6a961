WITH runs(run, until) AS (
    VALUES ('earlier', TIMESTAMPTZ '2021-01-01 00:00:00+00'), ('later', TIMESTAMPTZ 'infinity')
),
paid AS (
    SELECT run, to_address AS address, value, gas, utc_day
    FROM transactions JOIN runs ON delivered_at < until
),
listed AS (
    SELECT run, address
    FROM contracts JOIN contract_lines USING (line_id) JOIN runs ON delivered_at < until
),
mined AS (SELECT run, line_id, miner, size FROM blocks JOIN runs ON delivered_at < until),
scammed AS (
    SELECT run, scam_id, category, value, utc_day
    FROM reports JOIN runs ON delivered_at < until JOIN paid USING (run, address)
    WHERE gas IS NOT NULL
),
items AS (
    SELECT run, 'monthly_tx_count' AS result_name, strftime(utc_day, '%m %Y') AS item,
           count(*)::DECIMAL(38, 0) AS amount, NULL::DOUBLE AS avg_value
    FROM paid GROUP BY 1, 3
    UNION ALL
    SELECT run, 'monthly_avg_value', strftime(utc_day, '%m %Y'), NULL,
           sum(value)::VARCHAR::DOUBLE / count(*)
    FROM paid GROUP BY 1, 3
    UNION ALL
    SELECT run, 'top_contracts', address, sum(value), NULL
    FROM paid JOIN listed USING (run, address) GROUP BY 1, 3
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY sum(value) DESC, address) <= 10
    UNION ALL
    SELECT run, 'top_miners', miner, sum(size)::DECIMAL(38, 0), NULL
    FROM mined WHERE size IS NOT NULL GROUP BY 1, 3
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY sum(size) DESC, miner) <= 10
    UNION ALL
    SELECT run, 'block_hex_overhead', field, sum(hex_chars)::DECIMAL(38, 0), NULL
    FROM block_hex_fields JOIN mined USING (line_id) GROUP BY 1, 3
    UNION ALL
    SELECT run, 'top_scams', scam_id::VARCHAR, sum(value), NULL FROM scammed GROUP BY run, scam_id
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY sum(value) DESC, scam_id) <= 10
    UNION ALL
    SELECT run, 'monthly_' || replace(lower(category), ' ', '_') || '_value',
           strftime(utc_day, '%m %y'), sum(value), NULL
    FROM scammed WHERE category IN ('Scamming', 'Phishing', 'Fake ICO') GROUP BY 1, 2, 3
    UNION ALL
    SELECT run, 'top_scam_categories', category, sum(value), NULL FROM scammed GROUP BY 1, 3
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY sum(value) DESC, category) <= 10
)
SELECT result_name, item, if(count(*) = 2, 'both', min(run) || '_only') AS presence,
       min(amount) FILTER (run = 'earlier') AS earlier_amount,
       min(amount) FILTER (run = 'later') AS later_amount,
       later_amount - earlier_amount AS amount_change,
       min(avg_value) FILTER (run = 'earlier') AS earlier_avg,
       min(avg_value) FILTER (run = 'later') AS later_avg
FROM items GROUP BY 1, 2

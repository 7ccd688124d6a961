WITH RECURSIVE listings AS (SELECT DISTINCT scam_id, address FROM reports WHERE address <> ''),
reach(scam_id, other_id) AS (
    SELECT scam_id, scam_id FROM reports
    UNION
    SELECT reach.scam_id, b.scam_id
    FROM reach JOIN listings a ON a.scam_id = other_id JOIN listings b USING (address)
),
members AS (
    SELECT scam_id, min(other_id) AS campaign_id, count(*) AS scam_count FROM reach GROUP BY 1
),
takings AS (
    SELECT campaign_id, count(DISTINCT address) AS addresses, sum(value) AS paid
    FROM (SELECT DISTINCT campaign_id, address FROM members JOIN listings USING (scam_id))
    LEFT JOIN scam_transactions ON address = to_address GROUP BY 1
)
SELECT members.*, coalesce(addresses, 0) AS address_count, coalesce(paid, 0) AS campaign_value
FROM members LEFT JOIN takings USING (campaign_id)

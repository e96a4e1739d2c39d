-- Uses: pharmacy_feed_load
WITH updates AS (
    SELECT DISTINCT ON (claim_id, claim_line_number) * EXCLUDE (line_number, accepted)
    FROM pharmacy_feed_load
    WHERE accepted
    ORDER BY file_name DESC, line_number DESC
)
SELECT * FROM pharmacy_claim ANTI JOIN updates USING (claim_id, claim_line_number)
UNION ALL BY NAME
SELECT * FROM updates

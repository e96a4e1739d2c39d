WITH lines AS (
    SELECT *, row_number() OVER (
        PARTITION BY
            source_table, claim_id, claim_line_number, paid_date, paid_amount, allowed_amount
    ) = 1 AS is_first
    FROM (
        SELECT
            'medical_claim' AS source_table, claim_id, claim_line_number, patient_id,
            paid_date, paid_amount, allowed_amount
        FROM medical_claim
        UNION ALL
        SELECT
            'pharmacy_claim', claim_id, claim_line_number, patient_id,
            paid_date, paid_amount, allowed_amount
        FROM pharmacy_claim
    )
    WHERE claim_id IS NOT NULL AND claim_line_number IS NOT NULL
)
SELECT
    source_table, claim_id, claim_line_number, max(patient_id) AS patient_id,
    count(*) AS lines_received, count(*) FILTER (is_first) AS transactions,
    sum(paid_amount) FILTER (is_first) AS net_paid,
    sum(allowed_amount) FILTER (is_first) AS net_allowed,
    max(paid_date) AS last_paid_date,
    CASE
        WHEN bool_or(paid_amount < 0 OR allowed_amount < 0)
            AND coalesce(net_paid, 0) = 0 AND coalesce(net_allowed, 0) = 0 THEN 'reversed'
        WHEN net_paid < 0 OR net_allowed < 0 THEN 'unmatched_reversal'
        WHEN transactions > 1 THEN 'adjusted'
        ELSE 'original'
    END AS status
FROM lines
GROUP BY source_table, claim_id, claim_line_number

WITH repeated (source_table, test_name, foreign_key) AS (
    SELECT 'medical_claim', 'duplicate medical claims', claim_id FROM medical_claim
    QUALIFY count(*) OVER (PARTITION BY claim_id, claim_line_number) > 1
    UNION
    SELECT 'pharmacy_claim', 'duplicate pharmacy claims', claim_id FROM pharmacy_claim
    QUALIFY count(*) OVER (PARTITION BY claim_id, claim_line_number) > 1
    UNION
    SELECT 'eligibility', 'duplicate eligibility', patient_id FROM eligibility
    QUALIFY count(*) OVER (
        PARTITION BY
            patient_id, member_id, enrollment_start_date, enrollment_end_date, payer, payer_type
    ) > 1
)
SELECT
    source_table, 'all' AS claim_type, 'duplicate_values' AS test_category, test_name, foreign_key
FROM repeated

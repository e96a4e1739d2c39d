SELECT
    'medical claims without enrollment' AS test_description,
    count(DISTINCT claim_id) AS claim_count
FROM medical_claim ANTI JOIN eligibility USING (patient_id)
UNION ALL
SELECT 'rx claims without enrollment', count(DISTINCT claim_id)
FROM pharmacy_claim ANTI JOIN eligibility USING (patient_id)
UNION ALL
SELECT unnest(['claim_start_date > claim_end_date', 'admission_date > discharge_date']), unnest([
    count(DISTINCT claim_id) FILTER (claim_start_date > claim_end_date),
    count(DISTINCT claim_id) FILTER (admission_date > discharge_date)
])
FROM medical_claim
UNION ALL
SELECT
    'enrollment_start_date > enrollment_end_date',
    count(*) FILTER (enrollment_start_date > enrollment_end_date)
FROM eligibility

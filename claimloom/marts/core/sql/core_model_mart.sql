-- Uses: core_medical_claim, core_condition, core_procedure, core_encounter
-- Uses: core_patient, core_provider
SELECT * FROM (
    SELECT 'eligibility', count(*), count(DISTINCT patient_id), NULL FROM eligibility
    UNION ALL
    SELECT 'pharmacy_claim', count(*), count(DISTINCT patient_id), sum(paid_amount)
    FROM pharmacy_claim
    UNION ALL
    SELECT 'medical_claim', count(*), count(DISTINCT patient_id), sum(paid_amount)
    FROM core_medical_claim
    UNION ALL
    SELECT 'condition', count(*), count(DISTINCT patient_id), NULL FROM core_condition
    UNION ALL
    SELECT 'procedure', count(*), count(DISTINCT patient_id), NULL FROM core_procedure
    UNION ALL
    SELECT 'encounter', count(*), count(DISTINCT patient_id), sum(paid_amount) FROM core_encounter
    UNION ALL
    SELECT 'patient', count(*), count(DISTINCT patient_id), NULL FROM core_patient
    UNION ALL
    SELECT 'provider', count(*), NULL, NULL FROM core_provider
) AS totals (table_name, row_count, patient_count, paid_amount)

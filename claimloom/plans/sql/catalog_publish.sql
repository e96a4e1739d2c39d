-- Uses: core_medical_claim, core_condition, core_procedure, core_encounter
SELECT
    'core.' || name AS table_name, year(day)::INT AS service_year, count(*) AS row_count,
    count(DISTINCT patient_id) AS patient_count, sum(paid) AS paid_amount
FROM (
    SELECT 'medical_claim', coalesce(claim_start_date, claim_end_date), patient_id, paid_amount
    FROM core_medical_claim
    UNION ALL
    SELECT 'pharmacy_claim', dispensing_date, patient_id, paid_amount FROM pharmacy_claim
    UNION ALL
    SELECT 'condition', condition_date, patient_id, NULL FROM core_condition
    UNION ALL
    SELECT 'procedure', procedure_date, patient_id, NULL FROM core_procedure
    UNION ALL
    SELECT 'encounter', encounter_start_date, patient_id, paid_amount FROM core_encounter
) AS published (name, day, patient_id, paid)
GROUP BY ALL

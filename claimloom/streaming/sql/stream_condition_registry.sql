-- Uses: line_diagnoses
SELECT
    patient_id, condition_name,
    min(condition_date) AS first_diagnosis_date, max(condition_date) AS last_diagnosis_date,
    count(DISTINCT claim_id) AS claim_count
FROM line_diagnoses JOIN condition_hierarchy ON icd_10_cm_code = code
WHERE patient_id IS NOT NULL
GROUP BY ALL

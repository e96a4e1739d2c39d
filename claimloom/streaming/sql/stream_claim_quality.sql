WITH assessed AS (
    SELECT
        data_source, strftime(paid_date, '%Y%m') AS paid_month,
        claim_id IS NULL OR claim_line_number IS NULL OR patient_id IS NULL AS missing_key,
        patient_id IS NOT NULL
            AND NOT EXISTS (FROM eligibility e WHERE e.patient_id = line.patient_id) AS unenrolled,
        claim_start_date > claim_end_date OR admission_date > discharge_date AS reversed_date,
        diagnosis_code_type = 'icd-10-cm' AND diagnosis_code_1 IS NOT NULL
            AND diagnosis_code_1 NOT IN (
                SELECT code FROM terminology WHERE code_system = 'icd_10_cm'
            ) AS invalid_diagnosis
    FROM medical_claim line
)
SELECT
    data_source, paid_month, count(*) AS line_count,
    count(*) FILTER (missing_key) AS missing_key_lines,
    count(*) FILTER (unenrolled) AS unenrolled_lines,
    count(*) FILTER (reversed_date) AS reversed_date_lines,
    count(*) FILTER (invalid_diagnosis) AS invalid_diagnosis_lines,
    count(*) FILTER (missing_key OR unenrolled OR reversed_date OR invalid_diagnosis)
        AS faulty_lines
FROM assessed
GROUP BY ALL

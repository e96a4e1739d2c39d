-- Uses: hcc_diagnosis_mapping, hcc_outranking, line_diagnoses, member_months
WITH lines AS (
    SELECT *, hcpcs_code IN (
        SELECT code FROM value_set WHERE set_name = 'risk_hcpcs' AND payment_year = 2022
    ) AS listed, if(claim_type = 'institutional', left(bill_type_code, 2), NULL) AS bill
    FROM medical_claim
    WHERE year(claim_end_date) = 2021
), qualifying AS (
    FROM lines
    WHERE bill IN ('11', '41') OR listed AND (
        claim_type = 'professional' OR bill IN ('12', '13', '43', '71', '73', '76', '77', '85')
    )
), earlier AS (
    SELECT
        patient_id, mapped_code AS hcc_code,
        string_agg(DISTINCT code, ',' ORDER BY code) AS prior_diagnoses
    FROM line_diagnoses SEMI JOIN qualifying USING (claim_id, patient_id)
    JOIN value_set USING (code)
    WHERE code_type = 'icd-10-cm' AND set_name = 'diagnosis_hcc' AND model_version = 'CMS-HCC-V24'
        AND payment_year = 2022 AND payment_flag = 'Yes' AND mapped_code IS NOT NULL
    GROUP BY ALL
), statuses AS (
    SELECT patient_id, hcc_code, 1 AS priority, 'recaptured' AS status FROM hcc_diagnosis_mapping
    UNION ALL
    SELECT patient_id, lower, 2, 'superseded'
    FROM hcc_diagnosis_mapping JOIN hcc_outranking ON higher = hcc_code
    UNION ALL
    SELECT patient_id, higher, 3, 'milder'
    FROM hcc_diagnosis_mapping JOIN hcc_outranking ON lower = hcc_code
)
SELECT patient_id, hcc_code, coalesce(arg_min(status, priority), 'open') AS status, prior_diagnoses
FROM earlier
ANTI JOIN (
    SELECT patient_id, lower AS hcc_code FROM earlier JOIN hcc_outranking ON higher = hcc_code
) USING (patient_id, hcc_code)
SEMI JOIN (FROM member_months WHERE year = '2022') USING (patient_id)
LEFT JOIN statuses USING (patient_id, hcc_code)
GROUP BY patient_id, hcc_code, prior_diagnoses

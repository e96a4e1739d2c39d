-- Uses: input_cells
WITH tested AS (
    SELECT *, CASE
        WHEN name IN (
            'gender', 'race', 'payer_type', 'dual_status_code', 'medicare_status_code',
            'claim_type', 'diagnosis_code_type'
        ) THEN 'all'
        WHEN name = 'diagnosis_code_1' AND line_code_type = 'icd-10-cm' THEN 'all'
        WHEN line_type = 'professional' AND name = 'place_of_service_code' THEN line_type
        WHEN line_type = 'institutional' AND name IN (
            'bill_type_code', 'revenue_center_code', 'discharge_disposition_code',
            'admit_source_code', 'admit_type_code', 'ms_drg_code', 'apr_drg_code',
            'diagnosis_poa_1', 'procedure_code_type'
        ) THEN line_type
    END AS claim_type, CASE
        WHEN name = 'diagnosis_code_1' THEN 'icd_10_cm'
        WHEN name = 'diagnosis_poa_1' THEN 'present_on_admission'
        WHEN ends_with(name, 'code_type') THEN 'code_type'
        ELSE replace(name, '_code', '')
    END AS code_list
    FROM input_cells
    WHERE value IS NOT NULL
)
SELECT
    source_table, claim_type, if(name = 'claim_type', name, 'invalid_values') AS test_category,
    name || ' invalid' AS test_name, foreign_key, count(*) AS filled_row_count
FROM tested ANTI JOIN terminology ON code_system = code_list AND code = value
WHERE claim_type IS NOT NULL
GROUP BY ALL

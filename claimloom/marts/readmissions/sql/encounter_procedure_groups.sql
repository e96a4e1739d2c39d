-- Uses: core_procedure
SELECT DISTINCT
    encounter_id, code AS procedure_code,
    if(code IN (SELECT code FROM terminology WHERE code_system = 'icd_10_pcs'), 1, 0)
        AS valid_code_flag,
    ccs_category AS procedure_ccs
FROM core_procedure LEFT JOIN px_category_map ON icd_10_pcs = code
WHERE encounter_id IS NOT NULL AND code_type = 'icd-10-pcs'

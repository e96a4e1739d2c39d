-- The value sets that an encounter's procedures, primary diagnosis and their groups are in.
-- Uses: core_procedure, encounter_quality_flags
WITH codes AS (
    SELECT encounter_id, unnest(['px_code', 'px_ccs']) AS kind, unnest([code, ccs_category]) AS code
    FROM core_procedure LEFT JOIN px_category_map ON icd_10_pcs = code
    WHERE code_type = 'icd-10-pcs' AND encounter_id IS NOT NULL
    UNION
    SELECT
        encounter_id, unnest(['dx_code', 'dx_ccs']), unnest([primary_diagnosis_code, diagnosis_ccs])
    FROM encounter_quality_flags
)
SELECT encounter_id, set_name, mapped_code
FROM codes JOIN value_set USING (code)
WHERE ends_with(set_name, kind)

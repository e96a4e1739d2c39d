-- Every rule that an encounter meets.
-- Uses: core_encounter, core_condition, core_procedure
WITH codes AS (
    SELECT encounter_id, 'ICD-10-CM' AS code_system, replace(code, '.', '') AS code
    FROM core_condition
    UNION
    SELECT encounter_id, unnest(['ICD-10-PCS', 'HCPCS']), replace(code, '.', '') FROM core_procedure
    UNION
    SELECT encounter_id, 'MS-DRG', ms_drg_code FROM core_encounter
)
SELECT
    struct_pack(
        patient_id, encounter_id, encounter_start_date,
        chronic_condition_type, condition_category, condition_name, data_source
    ) AS finding,
    patient_id, encounter_id, chronic_rule.*
FROM core_encounter JOIN codes USING (encounter_id) JOIN chronic_rule USING (code_system, code)

-- Uses: core_encounter, core_condition, core_medical_claim, encounter_overlap_pairs
WITH primaries AS (
    SELECT encounter_id, count(DISTINCT code) AS found, if(found = 1, min(code), NULL) AS code_found
    FROM core_condition
    WHERE diagnosis_rank = 1 AND code_type = 'icd-10-cm' AND claim_id IN (
        SELECT claim_id FROM core_medical_claim
        WHERE claim_type = 'institutional' AND encounter_type IS NOT NULL
    )
    GROUP BY encounter_id
), faults AS (
    SELECT
        encounter_id, code_found AS primary_diagnosis_code, ccs_category AS diagnosis_ccs,
        encounter_start_date IS NULL AS missing_admit_date_flag,
        encounter_end_date IS NULL AS missing_discharge_date_flag,
        encounter_start_date > encounter_end_date AS admit_after_discharge_flag,
        discharge_disposition_code IS NULL AS missing_discharge_disposition_code_flag,
        discharge_disposition_code IS NOT NULL AND discharge_disposition_code NOT IN (
            SELECT code FROM terminology WHERE code_system = 'discharge_disposition'
        ) AS invalid_discharge_disposition_code_flag,
        found IS NULL AS missing_primary_diagnosis_flag,
        found > 1 AS multiple_primary_diagnoses_flag,
        found = 1 AND term.code IS NULL AS invalid_primary_diagnosis_code_flag,
        term.code IS NOT NULL AND ccs_category IS NULL AS no_diagnosis_ccs_flag,
        encounter_id IN (
            SELECT unnest([encounter_id_a, encounter_id_b]) FROM encounter_overlap_pairs
        ) AS overlaps_with_another_encounter_flag,
        ms_drg_code IS NULL AS missing_ms_drg_flag,
        NOT EXISTS (
            FROM terminology WHERE code_system = 'ms_drg' AND code = ms_drg_code
        ) AS invalid_ms_drg_flag
    FROM core_encounter
    LEFT JOIN primaries USING (encounter_id)
    LEFT JOIN dx_category_map ON icd_10_cm_code = code_found
    LEFT JOIN terminology term ON term.code_system = 'icd_10_cm' AND term.code = code_found
)
SELECT
    encounter_id, primary_diagnosis_code, diagnosis_ccs,
    if(list_bool_or([*COLUMNS('_flag$')]), 1, 0) AS disqualified_encounter_flag,
    if(COLUMNS('(.*_flag)$'), 1, 0) AS '\1'
FROM faults

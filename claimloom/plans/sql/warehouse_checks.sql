-- Uses: chronic_conditions_wide, condition_families_wide, ccsr_procedure_wide
-- Uses: ccsr_principal_category, ccsr_mart, chronic_general_rules, chronic_hiv_rule
-- Uses: chronic_opioid_rule, chronic_conditions_mart, hcc_eligible_conditions, hcc_members
WITH ccsr_code_categories AS (
    FROM (SELECT unnest([*COLUMNS('^ccsr_category_[1-6]$')]) AS ccsr_category FROM dx_category_map)
    WHERE ccsr_category IS NOT NULL
), repeats (table_name, column_name, checked_rows, failures) AS (
    SELECT 'chronic_conditions_wide', 'patient_id', sum(n), count(*) FILTER (filled > 1)
    FROM (SELECT count(*) n, count(patient_id) filled
        FROM chronic_conditions_wide GROUP BY patient_id)
    UNION ALL
    SELECT 'condition_families_wide', 'patient_id', sum(n), count(*) FILTER (filled > 1)
    FROM (SELECT count(*) n, count(patient_id) filled
        FROM condition_families_wide GROUP BY patient_id)
    UNION ALL
    SELECT 'ccsr_procedure_wide', 'encounter_id', sum(n), count(*) FILTER (filled > 1)
    FROM (SELECT count(*) n, count(encounter_id) filled
        FROM ccsr_procedure_wide GROUP BY encounter_id)
    UNION ALL
    SELECT 'ccsr_principal_category', 'encounter_id', sum(n), count(*) FILTER (filled > 1)
    FROM (SELECT count(*) n, count(encounter_id) filled
        FROM ccsr_principal_category GROUP BY encounter_id)
    UNION ALL
    SELECT 'ccsr_mart', 'encounter_id', sum(n), count(*) FILTER (filled > 1)
    FROM (SELECT count(*) n, count(encounter_id) filled
        FROM ccsr_mart GROUP BY encounter_id)
    UNION ALL
    SELECT
        'chronic_conditions_mart', 'patient_id,encounter_id,encounter_start_date,condition_name',
        sum(n), count(*) FILTER (filled > 1)
    FROM (SELECT count(*) n, count(patient_id || encounter_id || encounter_start_date) filled
        FROM chronic_conditions_mart
        GROUP BY patient_id, encounter_id, encounter_start_date, condition_name)
), gaps (table_name, column_name, checked_rows, filled) AS (
    SELECT 'chronic_conditions_wide', 'patient_id', count(*), count(patient_id)
    FROM chronic_conditions_wide
    UNION ALL
    SELECT 'condition_families_wide', 'patient_id', count(*), count(patient_id)
    FROM condition_families_wide
    UNION ALL
    SELECT 'ccsr_procedure_wide', 'encounter_id', count(*), count(encounter_id)
    FROM ccsr_procedure_wide
    UNION ALL
    SELECT 'ccsr_principal_category', 'encounter_id', count(*), count(encounter_id)
    FROM ccsr_principal_category
    UNION ALL
    SELECT 'ccsr_principal_category', 'claim_id', count(*), count(claim_id)
    FROM ccsr_principal_category
    UNION ALL
    SELECT 'ccsr_principal_category', 'ccsr_category', count(*), count(ccsr_category)
    FROM ccsr_principal_category
    UNION ALL
    SELECT 'chronic_general_rules', 'patient_id', count(*), count(patient_id)
    FROM chronic_general_rules
    UNION ALL
    SELECT 'chronic_general_rules', 'encounter_id', count(*), count(encounter_id)
    FROM chronic_general_rules
    UNION ALL
    SELECT 'chronic_general_rules', 'condition_name', count(*), count(condition_name)
    FROM chronic_general_rules
    UNION ALL
    SELECT 'chronic_hiv_rule', 'patient_id', count(*), count(patient_id)
    FROM chronic_hiv_rule
    UNION ALL
    SELECT 'chronic_hiv_rule', 'encounter_id', count(*), count(encounter_id)
    FROM chronic_hiv_rule
    UNION ALL
    SELECT 'chronic_hiv_rule', 'condition_name', count(*), count(condition_name)
    FROM chronic_hiv_rule
    UNION ALL
    SELECT 'chronic_opioid_rule', 'patient_id', count(*), count(patient_id)
    FROM chronic_opioid_rule
    UNION ALL
    SELECT 'chronic_opioid_rule', 'encounter_id', count(*), count(encounter_id)
    FROM chronic_opioid_rule
    UNION ALL
    SELECT 'chronic_opioid_rule', 'condition_name', count(*), count(condition_name)
    FROM chronic_opioid_rule
    UNION ALL
    SELECT 'chronic_conditions_mart', 'condition_name', count(*), count(condition_name)
    FROM chronic_conditions_mart
    UNION ALL
    SELECT 'hcc_eligible_conditions', 'condition_code', count(*), count(condition_code)
    FROM hcc_eligible_conditions
    UNION ALL
    SELECT 'hcc_members', 'patient_id', count(*), count(patient_id)
    FROM hcc_members
    UNION ALL
    SELECT 'ccsr_code_categories', 'ccsr_category', count(*), count(ccsr_category)
    FROM ccsr_code_categories
)
SELECT
    table_name, column_name, check_name,
    if(
        starts_with(table_name, 'ccsr_')
            AND NOT (table_name = 'ccsr_procedure_wide' AND check_name = 'unique'),
        'warn', 'error'
    ) AS severity,
    coalesce(checked_rows, 0)::BIGINT AS checked_rows, failures,
    if(failures = 0, 'pass', severity) AS status
FROM (
    SELECT *, 'unique' AS check_name FROM repeats
    UNION ALL
    SELECT table_name, column_name, checked_rows, checked_rows - filled, 'not_null' FROM gaps
)

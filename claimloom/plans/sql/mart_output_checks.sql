-- Uses: risk_score_mart, hcc_members, hcc_demographic_factors, member_month_spend_wide
-- Uses: condition_families_mart, chronic_conditions_mart, chronic_hiv_rule, chronic_opioid_rule
-- Uses: ccsr_mart, ccsr_principal_category, ccsr_procedure_long
WITH results (table_name, column_name, check_name, failures) AS (
    SELECT 'risk_score_mart', 'patient_id', 'unique', count(*)
    FROM (SELECT 1 FROM risk_score_mart GROUP BY patient_id HAVING count(patient_id) > 1)
    UNION ALL
    SELECT 'hcc_members', 'patient_id', 'unique', count(*)
    FROM (SELECT 1 FROM hcc_members GROUP BY patient_id HAVING count(patient_id) > 1)
    UNION ALL
    SELECT 'hcc_demographic_factors', 'patient_id', 'unique', count(*)
    FROM (SELECT 1 FROM hcc_demographic_factors GROUP BY patient_id HAVING count(patient_id) > 1)
    UNION ALL
    SELECT 'member_month_spend_wide', 'patient_id,year_month', 'unique', count(*) FROM (
        SELECT 1 FROM member_month_spend_wide
        GROUP BY patient_id, year_month HAVING count(patient_id) > 1
    )
    UNION ALL
    SELECT 'condition_families_mart', 'patient_id,condition_name', 'unique', count(*) FROM (
        SELECT 1 FROM condition_families_mart
        GROUP BY patient_id, condition_name HAVING count(patient_id) > 1
    )
    UNION ALL
    SELECT 'ccsr_principal_category', 'claim_id', 'unique', count(*)
    FROM (SELECT 1 FROM ccsr_principal_category GROUP BY claim_id HAVING count(claim_id) > 1)
    UNION ALL
    SELECT 'chronic_conditions_mart', 'patient_id', 'not_null', count(*) - count(patient_id)
    FROM chronic_conditions_mart
    UNION ALL
    SELECT 'chronic_conditions_mart', 'encounter_id', 'not_null', count(*) - count(encounter_id)
    FROM chronic_conditions_mart
    UNION ALL
    SELECT 'ccsr_mart', 'ccsr_category', 'not_null', count(*) - count(ccsr_category) FROM ccsr_mart
    UNION ALL
    SELECT 'ccsr_procedure_long', 'ccsr_category', 'not_null', count(*) - count(ccsr_category)
    FROM ccsr_procedure_long
    UNION ALL
    SELECT 'ccsr_procedure_long', 'encounter_id', 'not_null', count(*) - count(encounter_id)
    FROM ccsr_procedure_long
    UNION ALL
    SELECT 'chronic_hiv_rule', 'condition_name', 'accepted_values', count(DISTINCT condition_name)
    FROM chronic_hiv_rule
    WHERE condition_name
        <> 'Human Immunodeficiency Virus and/or Acquired Immunodeficiency Syndrome (HIV/AIDS)'
    UNION ALL
    SELECT
        'chronic_opioid_rule', 'condition_name', 'accepted_values', count(DISTINCT condition_name)
    FROM chronic_opioid_rule
    WHERE condition_name <> 'Opioid Use Disorder (OUD)'
)
SELECT
    table_name, column_name, check_name,
    if(starts_with(table_name, 'ccsr_'), 'warn', 'error') AS severity,
    failures, if(failures = 0, 'pass', severity) AS status
FROM results

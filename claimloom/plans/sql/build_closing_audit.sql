-- Uses: service_category_mart, service_input_problems, service_category_conflicts
-- Uses: hcc_eligible_conditions, hcc_after_hierarchy, hcc_members, hcc_demographic_factors
-- Uses: hcc_interaction_factors, hcc_risk_factors, risk_score_mart, ccsr_mart
-- Uses: ccsr_procedure_long, ccsr_principal_category, ccsr_condition_wide, ccsr_procedure_wide
SELECT *, if(row_count = 0 OR table_name LIKE 'service%', NULL, '2024-07-01 06:00:00') AS run_time
FROM (
    SELECT 'service_category_mart', count(*), NULL, count(DISTINCT claim_id)
    FROM service_category_mart
    UNION ALL
    SELECT 'service_input_problems', count(*), NULL, count(DISTINCT claim_id)
    FROM service_input_problems
    UNION ALL
    SELECT 'service_category_conflicts', count(*), NULL, count(DISTINCT claim_id)
    FROM service_category_conflicts
    UNION ALL
    SELECT 'hcc_eligible_conditions', count(*), count(DISTINCT patient_id), NULL
    FROM hcc_eligible_conditions
    UNION ALL
    SELECT 'hcc_after_hierarchy', count(*), count(DISTINCT patient_id), NULL
    FROM hcc_after_hierarchy
    UNION ALL
    SELECT 'hcc_members', count(*), count(DISTINCT patient_id), NULL
    FROM hcc_members
    UNION ALL
    SELECT 'hcc_demographic_factors', count(*), count(DISTINCT patient_id), NULL
    FROM hcc_demographic_factors
    UNION ALL
    SELECT 'hcc_interaction_factors', count(*), count(DISTINCT patient_id), NULL
    FROM hcc_interaction_factors
    UNION ALL
    SELECT 'hcc_risk_factors', count(*), count(DISTINCT patient_id), NULL
    FROM hcc_risk_factors
    UNION ALL
    SELECT 'risk_score_mart', count(*), count(DISTINCT patient_id), NULL
    FROM risk_score_mart
    UNION ALL
    SELECT 'ccsr_mart', count(*), count(DISTINCT patient_id), count(DISTINCT claim_id)
    FROM ccsr_mart
    UNION ALL
    SELECT 'ccsr_procedure_long', count(*), count(DISTINCT patient_id), NULL
    FROM ccsr_procedure_long
    UNION ALL
    SELECT 'ccsr_principal_category', count(*), count(DISTINCT patient_id), count(DISTINCT claim_id)
    FROM ccsr_principal_category
    UNION ALL
    SELECT 'ccsr_condition_wide', count(*), count(DISTINCT patient_id), count(DISTINCT claim_id)
    FROM ccsr_condition_wide
    UNION ALL
    SELECT 'ccsr_procedure_wide', count(*), count(DISTINCT patient_id), NULL
    FROM ccsr_procedure_wide
) AS inventory (table_name, row_count, patient_count, claim_count)

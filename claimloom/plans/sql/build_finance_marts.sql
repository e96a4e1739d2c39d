-- Uses: service_category_mart, member_months, pmpm_mart, date_profiling_mart
SELECT 'service_category_mart' AS mart, true AS enabled, count(*) AS row_count
FROM service_category_mart
UNION ALL SELECT 'member_months', true, count(*) FROM member_months
UNION ALL SELECT 'pmpm_mart', true, count(*) FROM pmpm_mart
UNION ALL SELECT 'date_profiling_mart', true, count(*) FROM date_profiling_mart
UNION ALL SELECT unnest([
    'encounter_grouper_mart', 'core_model_mart', 'ccsr_mart', 'chronic_conditions_mart',
    'condition_families_mart', 'risk_score_mart', 'readmissions_mart', 'data_profiling_mart'
]), false, NULL

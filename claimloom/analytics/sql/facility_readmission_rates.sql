-- Uses: readmissions_mart
WITH admissions AS (
    SELECT *, avg(unplanned_readmit_30_flag) OVER (PARTITION BY specialty_cohort) AS cohort_rate
    FROM readmissions_mart
    WHERE index_admission_flag = 1
)
SELECT
    facility_npi, provider_name, count(*) AS index_admissions,
    count(*) FILTER (unplanned_readmit_30_flag = 1) AS readmissions,
    readmissions / index_admissions AS observed_rate,
    sum(cohort_rate) AS expected_readmissions,
    readmissions / nullif(expected_readmissions, 0) AS observed_to_expected
FROM admissions LEFT JOIN provider ON npi = facility_npi
GROUP BY facility_npi, provider_name

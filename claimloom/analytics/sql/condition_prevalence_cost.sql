-- Uses: member_month_spend_wide, condition_families_mart
WITH months AS (
    SELECT DISTINCT
        patient_id, year_month, CAST(year_month[:4] AS INTEGER) AS calendar_year, total_paid AS paid
    FROM member_month_spend_wide
    WHERE patient_id IS NOT NULL
), affected AS (
    SELECT DISTINCT months.*, condition_name
    FROM months JOIN condition_families_mart USING (patient_id)
    WHERE year(first_diagnosis_date) <= calendar_year
), members AS (
    SELECT calendar_year, count(DISTINCT patient_id) AS members FROM months GROUP BY ALL
)
SELECT
    calendar_year, condition_name, count(DISTINCT patient_id) AS patients,
    patients / members AS prevalence, count(*) AS covered_months, sum(paid) AS total_paid,
    CAST(total_paid AS DOUBLE) / covered_months AS paid_pmpm
FROM affected JOIN members USING (calendar_year)
GROUP BY calendar_year, condition_name, members

-- Uses: service_category_mart, member_months
WITH members AS (
    SELECT year_month, count(DISTINCT patient_id) AS members FROM member_months GROUP BY ALL
)
SELECT
    year_month, service_category_2,
    count(DISTINCT claim_id) AS claims, count(DISTINCT patient_id) AS patients, members,
    claims * 12000 / members AS annual_claims_per_thousand
FROM (
    SELECT *, strftime(coalesce(claim_start_date, claim_end_date), '%Y%m') AS year_month
    FROM medical_claim
)
JOIN service_category_mart USING (claim_id, claim_line_number)
JOIN member_months USING (patient_id, year_month)
JOIN members USING (year_month)
GROUP BY year_month, service_category_2, members

-- Uses: professional_service_rules, member_months
WITH visits AS (
    SELECT DISTINCT patient_id, rendering_npi AS npi, claim_start_date AS day
    FROM medical_claim JOIN professional_service_rules USING (claim_id, claim_line_number)
    WHERE service_category_2 = 'Office Visit' AND rendering_npi IS NOT NULL
), months AS (
    SELECT DISTINCT patient_id, year_month, month_start, month_end
    FROM member_months WHERE patient_id IS NOT NULL
), winners AS (
    SELECT
        months.patient_id, year_month, npi, count(*) AS visits, max(day) AS last_visit_date,
        sum(count(*)) OVER (PARTITION BY months.patient_id, year_month) AS total
    FROM months
    JOIN visits ON visits.patient_id = months.patient_id
        AND day BETWEEN month_start - INTERVAL 11 MONTH AND month_end
    GROUP BY months.patient_id, year_month, npi
    QUALIFY row_number() OVER (
        PARTITION BY months.patient_id, year_month ORDER BY count(*) DESC, max(day) DESC, npi
    ) = 1
)
SELECT
    patient_id, year_month, npi, provider_name, coalesce(visits, 0) AS provider_visits,
    coalesce(total, 0)::BIGINT AS all_visits, last_visit_date
FROM months LEFT JOIN winners USING (patient_id, year_month) LEFT JOIN provider USING (npi)

-- Uses: service_category_mart
WITH lines AS (
    SELECT
        patient_id, encounter_type, claim_id, paid_amount,
        coalesce(claim_start_date, claim_end_date) AS first_day,
        coalesce(claim_end_date, claim_start_date) AS last_day
    FROM medical_claim
    JOIN (
        SELECT DISTINCT claim_id, claim_line_number, service_category_2 AS encounter_type
        FROM service_category_mart WHERE service_category_2 <> 'Acute Inpatient'
    ) USING (claim_id, claim_line_number)
    WHERE patient_id IS NOT NULL AND first_day <= last_day
), openings AS (
    SELECT DISTINCT patient_id, encounter_type, first_day AS encounter_start_date
    FROM lines own
    WHERE NOT EXISTS (
        FROM lines other
        WHERE other.patient_id = own.patient_id AND other.encounter_type = own.encounter_type
            AND other.first_day < own.first_day AND other.last_day >= own.first_day
    )
)
SELECT
    lines.patient_id, lines.encounter_type, encounter_start_date,
    max(last_day) AS encounter_end_date, min(claim_id) AS first_claim_id,
    count(DISTINCT claim_id) AS claim_count, count(*) AS line_count, sum(paid_amount) AS paid_amount
FROM lines
ASOF JOIN openings ON lines.patient_id = openings.patient_id
    AND lines.encounter_type = openings.encounter_type AND first_day >= encounter_start_date
GROUP BY ALL

WITH stays AS (
    SELECT DISTINCT patient_id, admission_date, discharge_date, discharge_disposition_code
    FROM medical_claim
    WHERE left(bill_type_code, 2) IN ('11', '12')
)
SELECT
    patient_id, later.admission_date, max(earlier.discharge_date) AS prior_discharge_date,
    CAST(later.admission_date - prior_discharge_date AS INTEGER) AS days_since_discharge
FROM stays later JOIN stays earlier USING (patient_id)
WHERE later.admission_date - earlier.discharge_date BETWEEN 1 AND 30
    AND coalesce(earlier.discharge_disposition_code, '') NOT IN ('30', '02')
GROUP BY patient_id, later.admission_date

-- Uses: acute_inpatient_claims, inpatient_claim_merge
WITH members AS (
    SELECT *, min(start_date) OVER stay AS first_day, max(end_date) OVER stay AS last_day
    FROM acute_inpatient_claims JOIN inpatient_claim_merge USING (claim_id, patient_id)
    WINDOW stay AS (PARTITION BY encounter_id)
)
SELECT
    encounter_id, patient_id, count(*) AS claim_count,
    first_day AS encounter_start_date, last_day AS encounter_end_date,
    max(admit_source_code) FILTER (start_date = first_day) AS encounter_admit_source_code,
    max(admit_type_code) FILTER (start_date = first_day) AS encounter_admit_type_code,
    max(discharge_disposition_code) FILTER (end_date = last_day)
        AS encounter_discharge_disposition_code
FROM members
GROUP BY encounter_id, patient_id, first_day, last_day

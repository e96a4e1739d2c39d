-- Uses: lines_with_acute_signs
SELECT
    claim_id,
    max(patient_id) AS patient_id,
    min(claim_start_date) AS claim_start_date,
    max(claim_end_date) AS claim_end_date,
    min(admission_date) AS admission_date,
    max(COLUMNS('(discharge_date|admit_.*_code|discharge_disposition_code|facility_npi)')) AS '\1',
    max(claim_type) AS claim_type,
    coalesce(min(admission_date), min(claim_start_date)) AS start_date,
    coalesce(max(discharge_date), max(claim_end_date)) AS end_date,
    max(data_source) AS data_source
FROM lines_with_acute_signs
GROUP BY claim_id
HAVING bool_or(inpatient_bill) AND bool_or(known_drg) AND bool_or(room_and_board)

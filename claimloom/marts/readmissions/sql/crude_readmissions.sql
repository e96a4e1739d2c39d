-- Uses: inpatient_encounters, encounter_overlap_pairs
WITH stays AS (
    SELECT
        encounter_id, patient_id,
        encounter_start_date AS admit_date, encounter_end_date AS discharge_date
    FROM inpatient_encounters
    WHERE encounter_start_date <= encounter_end_date AND encounter_id NOT IN (
        SELECT unnest([encounter_id_a, encounter_id_b]) FROM encounter_overlap_pairs
    )
)
SELECT
    stays.*,
    if(later.admit_date IS NULL, 0, 1) AS had_readmission_flag,
    CAST(later.admit_date - stays.discharge_date AS INTEGER) AS days_to_readmit,
    if(days_to_readmit <= 30, 1, 0) AS readmit_30_flag
FROM stays ASOF LEFT JOIN stays later
    ON stays.patient_id = later.patient_id AND stays.admit_date < later.admit_date

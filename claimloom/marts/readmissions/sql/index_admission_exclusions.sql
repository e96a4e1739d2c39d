-- Uses: encounters_augmented
SELECT
    encounter_id,
    if(discharge_date + 30 <= max(discharge_date) OVER (), 0, 1) AS short_follow_up_flag,
    if(discharge_disposition_code IN ('02', '07', '20'), 1, 0) AS irregular_discharge_flag,
    if(diagnosis_ccs IN (SELECT code FROM value_set WHERE set_name = 'excluded_dx_ccs'), 1, 0)
        AS excluded_diagnosis_flag,
    index_admission_flag
FROM encounters_augmented

-- Uses: inpatient_encounters
SELECT DISTINCT
    patient_id,
    least(inside.encounter_id, around.encounter_id) AS encounter_id_a,
    greatest(inside.encounter_id, around.encounter_id) AS encounter_id_b
FROM (
    SELECT *, unnest([encounter_start_date, encounter_end_date]) AS day FROM inpatient_encounters
) inside
JOIN inpatient_encounters around USING (patient_id)
WHERE inside.encounter_id <> around.encounter_id
    AND day BETWEEN around.encounter_start_date AND around.encounter_end_date

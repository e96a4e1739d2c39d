-- Uses: readmissions_mart
WITH RECURSIVE links AS (
    SELECT encounter_id, readmission_encounter_id AS next_id
    FROM readmissions_mart
    WHERE readmit_30_flag = 1
), walk (first_encounter_id, encounter_id, step) AS (
    SELECT encounter_id, encounter_id, 1 FROM links
    WHERE encounter_id NOT IN (SELECT next_id FROM links)
    UNION ALL
    SELECT first_encounter_id, next_id, step + 1 FROM walk JOIN links USING (encounter_id)
)
SELECT
    first_encounter_id, arg_max(encounter_id, step) AS last_encounter_id, patient_id,
    count(*) AS stays, arg_min(admit_date, step) AS chain_start,
    arg_max(discharge_date, step) AS chain_end,
    CAST(sum(length_of_stay) AS BIGINT) AS inpatient_days,
    sum(coalesce(paid_amount, 0)) AS total_paid
FROM walk JOIN readmissions_mart USING (encounter_id)
GROUP BY first_encounter_id, patient_id

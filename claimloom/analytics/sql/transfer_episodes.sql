-- Uses: inpatient_encounters, encounter_overlap_pairs
WITH RECURSIVE pairs (a, b) AS (
    SELECT encounter_id_a, encounter_id_b FROM encounter_overlap_pairs
    UNION
    SELECT sender.encounter_id, receiver.encounter_id
    FROM inpatient_encounters sender JOIN inpatient_encounters receiver USING (patient_id)
    WHERE sender.encounter_discharge_disposition_code = '02'
        AND receiver.encounter_start_date - sender.encounter_end_date IN (0, 1)
), reachable (encounter_id, other) AS (
    SELECT encounter_id, encounter_id FROM inpatient_encounters
    UNION
    SELECT encounter_id, b
    FROM reachable JOIN (FROM pairs UNION SELECT b, a FROM pairs) ON a = other
)
SELECT
    reachable.encounter_id, patient_id, min(other) AS episode_id, count(*) AS episode_encounters,
    min(encounter_start_date) AS episode_start, max(encounter_end_date) AS episode_end
FROM reachable JOIN inpatient_encounters stay ON stay.encounter_id = other
GROUP BY ALL

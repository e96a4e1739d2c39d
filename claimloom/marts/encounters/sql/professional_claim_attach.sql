-- Uses: inpatient_encounters
WITH claims AS (
    SELECT
        claim_id, patient_id,
        min(coalesce(claim_start_date, claim_line_start_date, claim_end_date, claim_line_end_date))
            AS start_date,
        max(coalesce(claim_end_date, claim_line_end_date, claim_start_date, claim_line_start_date))
            AS end_date
    FROM medical_claim
    WHERE claim_id IN (SELECT claim_id FROM medical_claim WHERE place_of_service_code = '21')
    GROUP BY ALL
)
SELECT
    claims.*,
    if(count(stay.encounter_id) = 1, min(stay.encounter_id), NULL) AS encounter_id,
    if(count(stay.encounter_id) = 0, 1, 0) AS orphan_claim_flag,
    count(stay.encounter_id) AS encounter_count
FROM claims
LEFT JOIN inpatient_encounters stay
    ON stay.patient_id = claims.patient_id
    AND encounter_start_date <= least(start_date, end_date)
    AND encounter_end_date >= greatest(start_date, end_date)
GROUP BY ALL

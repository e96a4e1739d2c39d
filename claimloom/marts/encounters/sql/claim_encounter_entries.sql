-- What is known about the encounter of each facility, orphan or ambiguous claim.
-- Uses: inpatient_claim_merge, inpatient_encounters, professional_claim_attach
SELECT claim_id, patient_id, 'acute inpatient' AS encounter_type, * EXCLUDE (claim_id, patient_id)
FROM (
    SELECT
        claim.*, stay.* EXCLUDE (encounter_id, patient_id, claim_count),
        0 AS orphan_claim_flag, 1 AS encounter_count
    FROM inpatient_claim_merge claim
    LEFT JOIN inpatient_encounters stay ON stay.encounter_id = claim.encounter_id
    UNION ALL BY NAME
    SELECT claim_id, patient_id, orphan_claim_flag, encounter_count
    FROM professional_claim_attach
    WHERE encounter_count <> 1
)

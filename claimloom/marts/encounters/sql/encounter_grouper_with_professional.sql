-- Uses: claim_encounter_entries, encounter_claim_crosswalk, inpatient_encounters
-- Uses: service_category_mart
WITH entries AS (
    FROM claim_encounter_entries
    UNION ALL BY NAME
    SELECT
        claim_id, claim.patient_id, stay.* EXCLUDE (patient_id, claim_count),
        'acute inpatient' AS encounter_type, 0 AS orphan_claim_flag, 1 AS encounter_count
    FROM encounter_claim_crosswalk claim
    JOIN inpatient_encounters stay ON stay.encounter_id = claim.encounter_id
    WHERE claim_role = 'professional'
)
SELECT
    claim_id, claim_line_number, line.claim_type, patient_id,
    service_category_1, service_category_2, entry.* EXCLUDE (claim_id, patient_id), data_source
FROM medical_claim line
LEFT JOIN entries entry USING (claim_id, patient_id)
LEFT JOIN service_category_mart USING (claim_id, claim_line_number)

-- Uses: claim_encounter_entries, service_category_mart
SELECT
    claim_id, claim_line_number, line.claim_type, patient_id,
    service_category_1, service_category_2, entry.* EXCLUDE (claim_id, patient_id), data_source
FROM medical_claim line
LEFT JOIN claim_encounter_entries entry USING (claim_id, patient_id)
LEFT JOIN service_category_mart USING (claim_id, claim_line_number)

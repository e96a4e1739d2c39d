-- Uses: inpatient_claim_merge, professional_claim_attach
SELECT encounter_id, claim_id, patient_id, 'facility' AS claim_role
FROM inpatient_claim_merge
WHERE encounter_id IS NOT NULL
UNION ALL
SELECT encounter_id, claim_id, patient_id, 'professional'
FROM professional_claim_attach ANTI JOIN inpatient_claim_merge USING (encounter_id, claim_id)
WHERE encounter_id IS NOT NULL

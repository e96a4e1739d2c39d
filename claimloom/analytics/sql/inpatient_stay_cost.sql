-- Uses: encounter_claim_crosswalk
SELECT
    encounter_id, patient_id,
    count(DISTINCT claim_id) FILTER (claim_role = 'facility') AS facility_claims,
    count(DISTINCT claim_id) FILTER (claim_role = 'professional') AS professional_claims,
    coalesce(sum(paid_amount) FILTER (claim_role = 'facility'), 0) AS facility_paid,
    coalesce(sum(paid_amount) FILTER (claim_role = 'professional'), 0) AS professional_paid,
    facility_paid + professional_paid AS total_paid
FROM encounter_claim_crosswalk JOIN medical_claim USING (claim_id, patient_id)
GROUP BY encounter_id, patient_id

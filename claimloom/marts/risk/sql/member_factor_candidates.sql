-- Each priced member, with their categories, beside each factor of their status and setting.
-- Uses: hcc_demographic_factors, hcc_after_hierarchy, rounded_model_factors
SELECT
    m.patient_id, m AS member, f.*,
    (SELECT list(h.hcc_code) FROM hcc_after_hierarchy h WHERE h.patient_id = m.patient_id) AS held,
    f.medicaid_status = m.medicaid_status AND f.dual_status = m.dual_status AS same_coverage
FROM hcc_demographic_factors m
JOIN rounded_model_factors f
    ON f.enrollment_status = m.enrollment_status AND f.institutional_status = m.institutional_status
WHERE factor_type <> 'demographic'

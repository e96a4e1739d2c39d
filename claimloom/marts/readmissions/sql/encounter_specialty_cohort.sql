-- Uses: core_encounter, encounter_value_sets
WITH candidates AS (
    SELECT encounter_id, CASE set_name
        WHEN 'surgery_px_code' THEN 'Surgery/Gynecology'
        WHEN 'cohort_px_ccs' THEN if(mapped_code = 'Surgery/Gynecology', mapped_code, NULL)
        WHEN 'cohort_dx_ccs' THEN mapped_code
    END AS cohort
    FROM encounter_value_sets
)
SELECT encounter_id, coalesce(arg_min(cohort, list_position(
    ['Surgery/Gynecology', 'Cardiorespiratory', 'Cardiovascular', 'Neurology'], cohort
)), 'Medicine') AS specialty_cohort
FROM core_encounter LEFT JOIN candidates USING (encounter_id)
GROUP BY encounter_id

-- Uses: encounter_value_sets
SELECT encounter_id FROM encounter_value_sets
GROUP BY encounter_id
HAVING bool_or(set_name IN ('always_planned_px_ccs', 'always_planned_dx_ccs'))
    OR bool_or(set_name IN ('maybe_planned_px_code', 'maybe_planned_px_ccs'))
        AND NOT bool_or(set_name IN ('acute_dx_code', 'acute_dx_ccs'))

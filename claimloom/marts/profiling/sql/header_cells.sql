-- Per claim, claim type and header column: the number of its values, with and without null.
-- Uses: input_cells
SELECT
    foreign_key AS claim_id, line_type AS claim_type, name,
    line_type = 'professional' AND name IN ('place_of_service_code', 'billing_npi') AS loose,
    count(DISTINCT value) AS filled_values,
    count(DISTINCT [value]) AS all_values
FROM input_cells
WHERE foreign_key IS NOT NULL AND line_type IN ('institutional', 'professional') AND (
    name SIMILAR TO
        '(patient|member)_id|claim_(start|end)_date|diagnosis_code_.*|data_source|billing_npi'
    OR line_type = 'professional' AND name IN ('paid_date', 'place_of_service_code')
    OR line_type = 'institutional' AND name SIMILAR TO
        'admi.*|discharge_.*|bill_type_code|ms_drg_code|.*_npi|diagnosis_poa_.*|procedure_.*'
)
GROUP BY ALL

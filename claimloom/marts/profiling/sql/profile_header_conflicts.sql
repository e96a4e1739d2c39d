-- Uses: header_cells
SELECT
    'medical_claim' AS source_table, claim_type, 'header' AS test_category,
    name || ' duplicated' AS test_name, claim_id AS foreign_key
FROM header_cells
QUALIFY filled_values > 1
    AND bool_or(all_values > 1 AND NOT loose) OVER (PARTITION BY claim_id, claim_type)

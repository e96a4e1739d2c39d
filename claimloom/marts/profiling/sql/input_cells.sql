-- Every cell of the three inputs as text, with the key and types of its row.
SELECT * FROM (
    SELECT
        'medical_claim' AS source_table, claim_id AS foreign_key,
        claim_type AS line_type, diagnosis_code_type AS line_code_type,
        CAST(COLUMNS(*) AS VARCHAR)
    FROM medical_claim
) UNPIVOT INCLUDE NULLS (value FOR name IN (
    COLUMNS(* EXCLUDE (source_table, foreign_key, line_type, line_code_type))
))
UNION ALL BY NAME
SELECT * FROM (
    SELECT 'eligibility' AS source_table, patient_id AS foreign_key, CAST(COLUMNS(*) AS VARCHAR)
    FROM eligibility
) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (source_table, foreign_key))))
UNION ALL BY NAME
SELECT * FROM (
    SELECT 'pharmacy_claim' AS source_table, claim_id AS foreign_key, CAST(COLUMNS(*) AS VARCHAR)
    FROM pharmacy_claim
) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (source_table, foreign_key))))

WITH verdicts (source_table, foreign_key, test_name) AS (
    SELECT 'eligibility', patient_id, unnest([
        if(count(DISTINCT gender) > 1, 'multiple genders', NULL),
        if(count(DISTINCT race) > 1, 'multiple races', NULL),
        if(count(DISTINCT birth_date) > 1, 'multiple birth dates', NULL),
        if(count(DISTINCT death_date) > 1, 'multiple death dates', NULL),
        if(bool_or(birth_date > death_date), 'birth date after death date', NULL)
    ])
    FROM eligibility
    GROUP BY patient_id
    UNION
    SELECT 'medical_claim', claim_id, unnest([
        if(claim_start_date > claim_end_date, 'claim start date after claim end date', NULL),
        if(
            claim_type = 'institutional' AND admission_date > discharge_date,
            'admission date after discharge date', NULL
        ),
        if(claim_type IS NULL, 'claim_type missing', NULL),
        if(claim_type <> coalesce(
            if(coalesce(bill_type_code, revenue_center_code) IS NULL, NULL, 'institutional'),
            if(place_of_service_code IS NULL, NULL, 'professional')
        ), 'claim_type mapping incorrect', NULL)
    ])
    FROM medical_claim
)
SELECT
    source_table,
    if(starts_with(test_name, 'admission'), 'institutional', 'all') AS claim_type,
    if(starts_with(test_name, 'claim_type'), 'claim_type', 'plausibility') AS test_category,
    test_name, foreign_key
FROM verdicts
WHERE test_name IS NOT NULL

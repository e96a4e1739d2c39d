WITH cells AS (
    SELECT claim_id, name, value
    FROM (SELECT *, claim_type AS line_type FROM medical_claim WHERE claim_id IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR name IN (
        claim_type, place_of_service_code, hcpcs_code,
        bill_type_code, revenue_center_code, ms_drg_code, apr_drg_code
    ))
    WHERE name = 'claim_type'
        OR line_type = if(
            name IN ('place_of_service_code', 'hcpcs_code'), 'professional', 'institutional'
        )
)
SELECT claim_id, 'Missing ' || name AS dq_problem FROM cells
WHERE value IS NULL AND name NOT LIKE '%drg%'
UNION
SELECT claim_id, 'Invalid ' || name
FROM cells ANTI JOIN terminology ON code_system = replace(name, '_code', '') AND code = value
WHERE value IS NOT NULL
UNION
SELECT claim_id, 'Multiple ' || name
FROM medical_claim UNPIVOT (value FOR name IN (claim_type, bill_type_code))
WHERE claim_id IS NOT NULL
GROUP BY claim_id, name
HAVING count(DISTINCT value) > 1

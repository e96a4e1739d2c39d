-- Uses: institutional_service_rules, professional_service_rules
WITH matched AS (
    SELECT DISTINCT
        line.claim_id, line.claim_line_number, line.claim_type,
        coalesce(p.service_category_2, i.service_category_2, 'Other') AS category
    FROM medical_claim line
    LEFT JOIN professional_service_rules p
        ON line.claim_type = 'professional'
        AND p.claim_id = line.claim_id AND p.claim_line_number = line.claim_line_number
    LEFT JOIN institutional_service_rules i
        ON line.claim_type = 'institutional' AND i.claim_id = line.claim_id
    WHERE line.claim_type IN ('professional', 'institutional')
)
SELECT
    claim_id, claim_line_number, claim_type,
    CASE
        WHEN category LIKE '%Inpatient%' OR category = 'Skilled Nursing' THEN 'Inpatient'
        WHEN category IN ('Ambulance', 'Durable Medical Equipment', 'Lab') THEN 'Ancillary'
        WHEN category IN ('Office Visit', 'Other') THEN category
        ELSE 'Outpatient'
    END AS service_category_1,
    category AS service_category_2
FROM matched

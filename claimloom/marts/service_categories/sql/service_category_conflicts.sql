-- Uses: institutional_service_rules, professional_service_rules
SELECT claim_type, claim_id, claim_line_number, count(*) AS distinct_service_category_count
FROM (
    SELECT 'institutional' AS claim_type, * FROM institutional_service_rules
    UNION ALL BY NAME
    SELECT 'professional' AS claim_type, * FROM professional_service_rules
)
GROUP BY ALL
HAVING count(*) > 1

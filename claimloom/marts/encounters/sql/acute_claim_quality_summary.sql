-- Uses: acute_claim_flags
WITH totals AS (
    SELECT
        count(*) AS "Total acute inpatient institutional claims",
        count(nullif(dq_insight, 0)) AS "Acute inpatient institutional claims with insights",
        count(nullif(dq_problem, 0)) AS "Acute inpatient institutional claims with problems",
        count(nullif(COLUMNS('(.*_(not|missing|after).*)'), 0)) AS '\1'
    FROM acute_claim_flags
)
SELECT printf('%02d %s', row_number() OVER (), label) AS field, total_count
FROM (UNPIVOT totals ON COLUMNS(*) INTO NAME label VALUE total_count)

-- Uses: service_input_problems
SELECT dq_problem, count(DISTINCT claim_id) AS distinct_claims
FROM service_input_problems
GROUP BY ALL

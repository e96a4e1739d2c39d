WITH RECURSIVE ids AS (
    SELECT DISTINCT patient_id, member_id FROM eligibility WHERE patient_id IS NOT NULL
), reachable (patient_id, other) AS (
    SELECT patient_id, patient_id FROM ids
    UNION
    SELECT reachable.patient_id, b.patient_id
    FROM reachable JOIN ids a ON a.patient_id = other JOIN ids b USING (member_id)
)
SELECT patient_id, min(other) AS person_id, count(*) AS id_count FROM reachable GROUP BY ALL

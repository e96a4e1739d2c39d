-- Uses: condition_families_mart
WITH has AS (
    SELECT patient_id, condition_name, count(*) OVER (PARTITION BY condition_name) AS patients
    FROM (SELECT DISTINCT patient_id, condition_name FROM condition_families_mart)
    WHERE patient_id IS NOT NULL
)
SELECT
    a.condition_name AS condition_a, b.condition_name AS condition_b, count(*) AS patients_both,
    a.patients AS patients_a, b.patients AS patients_b,
    count(*) * (SELECT count(DISTINCT patient_id) FROM has) / (a.patients * b.patients) AS lift
FROM has a JOIN has b USING (patient_id)
WHERE a.condition_name < b.condition_name
GROUP BY a.condition_name, b.condition_name, a.patients, b.patients

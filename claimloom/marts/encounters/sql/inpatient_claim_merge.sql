-- Uses: acute_inpatient_claims
WITH claims AS (
    SELECT *, row_number() OVER (
        PARTITION BY patient_id ORDER BY end_date NULLS LAST, start_date NULLS LAST, claim_id
    ) AS place
    FROM acute_inpatient_claims
), bridged AS (
    SELECT DISTINCT a.patient_id, unnest(range(a.place, b.place)) AS place
    FROM claims a JOIN claims b USING (patient_id, facility_npi)
    WHERE a.end_date = b.end_date
        OR (b.end_date IS NOT NULL AND a.end_date >= b.start_date)
        OR (a.discharge_disposition_code = '30' AND b.start_date = a.end_date + 1)
), closing AS (
    SELECT * FROM claims ANTI JOIN bridged USING (patient_id, place)
)
SELECT claim_id, patient_id, (
    SELECT arg_min(closing.claim_id, closing.place) FROM closing
    WHERE closing.patient_id = claims.patient_id AND closing.place >= claims.place
) AS encounter_id
FROM claims

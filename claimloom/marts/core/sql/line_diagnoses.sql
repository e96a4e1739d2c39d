-- Every filled diagnosis slot of every claim line.
SELECT * FROM (
    SELECT
        claim_id, patient_id, data_source, diagnosis_code_type AS code_type,
        coalesce(
            admission_date, claim_start_date, claim_line_start_date,
            discharge_date, claim_end_date, claim_line_end_date
        ) AS condition_date,
        CAST(unnest(range(1, 26)) AS INTEGER) AS diagnosis_rank,
        unnest([*COLUMNS('^diagnosis_code_[0-9]+$')]) AS code,
        unnest([*COLUMNS('^diagnosis_poa_[0-9]+$')]) AS present_on_admit_code
    FROM medical_claim
)
WHERE code IS NOT NULL

-- Uses: acute_inpatient_claims
WITH value_counts AS (
    UNPIVOT (
        SELECT claim_id, count(DISTINCT COLUMNS(
            '^(patient_id|claim_(start|end)_date|admi.*|discharge.*|facility_npi|claim_type)$'
        )) AS '\1'
        FROM medical_claim
        GROUP BY claim_id
    ) ON COLUMNS(* EXCLUDE claim_id) INTO NAME name VALUE found
), faults AS (
    SELECT claim_id, name || if(found = 0, '_missing', '_not_unique') AS fault
    FROM value_counts
    WHERE found <> 1
    UNION ALL
    SELECT claim_id, 'claim_type_not_institutional' FROM medical_claim
    GROUP BY claim_id
    HAVING min(claim_type) <> 'institutional' AND max(claim_type) <> 'institutional'
    UNION ALL
    SELECT claim_id, unnest([
        if(claim_start_date > claim_end_date, 'claim_start_date_after_claim_end_date', NULL),
        if(admission_date > discharge_date, 'admission_date_after_discharge_date', NULL),
        if(start_date > end_date, 'start_date_after_end_date', NULL),
        if(start_date IS NULL, 'start_date_not_determined', NULL),
        if(end_date IS NULL, 'end_date_not_determined', NULL)
    ])
    FROM acute_inpatient_claims
), raised AS (
    SELECT DISTINCT claim_id, unnest([
        fault,
        CASE regexp_matches(fault, '^(patient_id|discharge_disposition|facility|start_|end_)')
            WHEN true THEN 'dq_problem' WHEN false THEN 'dq_insight'
        END
    ]) AS flag
    FROM faults SEMI JOIN acute_inpatient_claims USING (claim_id)
)
FROM raised PIVOT (count(*) FOR flag IN (
    'dq_problem', 'dq_insight', 'patient_id_not_unique', 'patient_id_missing',
    'claim_start_date_not_unique', 'claim_start_date_missing',
    'claim_end_date_not_unique', 'claim_end_date_missing', 'claim_start_date_after_claim_end_date',
    'admission_date_not_unique', 'admission_date_missing',
    'discharge_date_not_unique', 'discharge_date_missing', 'admission_date_after_discharge_date',
    'admit_type_code_not_unique', 'admit_type_code_missing',
    'admit_source_code_not_unique', 'admit_source_code_missing',
    'discharge_disposition_code_not_unique', 'discharge_disposition_code_missing',
    'facility_npi_not_unique', 'facility_npi_missing',
    'claim_type_not_unique', 'claim_type_missing', 'claim_type_not_institutional',
    'start_date_not_determined', 'end_date_not_determined', 'start_date_after_end_date'
))

-- Uses: input_cells
SELECT DISTINCT
    source_table, coalesce(line_type, 'all') AS claim_type, 'missing_values' AS test_category,
    name || ' missing' AS test_name, foreign_key
FROM input_cells
WHERE value IS NULL AND CASE
    WHEN source_table <> 'medical_claim' THEN true
    WHEN name IN ('bill_type_code', 'revenue_center_code', 'facility_npi')
        THEN line_type = 'institutional'
    WHEN name = 'place_of_service_code' THEN line_type = 'professional'
    WHEN name IN (
        'claim_id', 'claim_line_number', 'patient_id', 'member_id', 'claim_start_date',
        'claim_end_date', 'hcpcs_code', 'rendering_npi', 'billing_npi', 'paid_date', 'paid_amount',
        'diagnosis_code_type', 'diagnosis_code_1', 'data_source'
    ) THEN line_type IN ('institutional', 'professional')
END

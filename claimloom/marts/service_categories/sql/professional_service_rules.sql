WITH lines AS (
    SELECT claim_id, claim_line_number, hcpcs_code, place_of_service_code
    FROM medical_claim
    WHERE claim_type = 'professional' AND claim_id IS NOT NULL AND claim_line_number IS NOT NULL
), places (service_category_2, codes) AS (
    VALUES
        ('Acute Inpatient', ['21']),
        ('Ambulance', ['41', '42']),
        ('Ambulatory Surgery', ['24']),
        ('Dialysis', ['65']),
        ('Emergency Department', ['23']),
        ('Home Health', ['12']),
        ('Hospice', ['34']),
        ('Inpatient Psychiatric', ['51', '55', '56']),
        ('Inpatient Rehabilitation', ['61']),
        ('Lab', ['81']),
        ('Office Visit', ['02', '11']),
        ('Outpatient Hospital or Clinic', ['15', '17', '19', '22', '49', '50', '60', '71', '72']),
        ('Outpatient Psychiatric', ['52', '53', '57', '58']),
        ('Outpatient Rehabilitation', ['62']),
        ('Skilled Nursing', ['31', '32']),
        ('Urgent Care', ['20'])
), services (service_category_2, low, high) AS (
    VALUES ('Ambulance', 'A0425', 'A0436'), ('Durable Medical Equipment', 'E0100', 'E8002')
), earned AS (
    SELECT claim_id, claim_line_number, service_category_2
    FROM lines JOIN places ON list_contains(codes, place_of_service_code)
    UNION
    SELECT claim_id, claim_line_number, service_category_2
    FROM lines JOIN services ON hcpcs_code BETWEEN low AND high
)
SELECT * FROM earned
QUALIFY service_category_2 NOT IN ('Ambulatory Surgery', 'Home Health', 'Skilled Nursing')
    OR NOT bool_or(service_category_2 = 'Durable Medical Equipment')
        OVER (PARTITION BY claim_id, claim_line_number)

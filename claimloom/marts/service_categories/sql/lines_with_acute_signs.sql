-- Claim lines, with the three signs of an acute hospital stay.
SELECT
    *,
    left(bill_type_code, 2) IN ('11', '12') AS inpatient_bill,
    ms_drg_code IN (SELECT code FROM terminology WHERE code_system = 'ms_drg')
        OR apr_drg_code IN (SELECT code FROM terminology WHERE code_system = 'apr_drg')
        AS known_drg,
    regexp_full_match(revenue_center_code, '[0-9]{3}[0-46-9]') AND (
        revenue_center_code IN ('0100', '0101', '0164', '0167', '0179', '0219')
        OR revenue_center_code BETWEEN '0110' AND '0160'
        OR revenue_center_code BETWEEN '0169' AND '0174'
        OR revenue_center_code BETWEEN '0190' AND '0194'
        OR revenue_center_code BETWEEN '0199' AND '0214'
        OR revenue_center_code BETWEEN '1000' AND '1002'
    ) AS room_and_board
FROM medical_claim
WHERE claim_id IS NOT NULL

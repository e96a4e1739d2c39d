-- Uses: lines_with_acute_signs
WITH lines AS (
    SELECT *, left(bill_type_code, 2) AS bill
    FROM lines_with_acute_signs
    WHERE claim_type = 'institutional'
), by_bill AS (
    SELECT DISTINCT claim_id, CASE
        WHEN bill = '72' THEN 'Dialysis'
        WHEN bill IN ('31', '32', '33') THEN 'Home Health'
        WHEN bill IN ('81', '82') THEN 'Hospice'
        WHEN bill = '14' THEN 'Lab'
        WHEN bill = '52' THEN 'Outpatient Psychiatric'
        WHEN bill IN ('21', '22') THEN 'Skilled Nursing'
        WHEN bill IN ('13', '71', '73') THEN CASE
            WHEN revenue_center_code IN ('0450', '0451', '0452', '0459', '0981')
                THEN 'Emergency Department'
            WHEN revenue_center_code = '0456' THEN 'Urgent Care'
            ELSE 'Outpatient Hospital or Clinic'
        END
    END AS service_category_2
    FROM lines
)
SELECT * FROM by_bill
WHERE service_category_2 IS NOT NULL
QUALIFY service_category_2 <> 'Outpatient Hospital or Clinic'
    OR NOT bool_or(service_category_2 IN ('Emergency Department', 'Urgent Care'))
        OVER (PARTITION BY claim_id)
UNION ALL
SELECT claim_id, 'Acute Inpatient' FROM lines
GROUP BY claim_id
HAVING bool_or(inpatient_bill) AND bool_or(known_drg) AND bool_or(room_and_board)

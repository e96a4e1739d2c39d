-- Uses: service_category_mart
SELECT
    patient_id, strftime(day, '%Y%m') AS year_month, service_category_1, service_category_2,
    sum(paid_amount) AS total_paid, sum(allowed_amount) AS total_allowed
FROM (
    SELECT
        patient_id, coalesce(claim_start_date, claim_end_date) AS day,
        service_category_1, service_category_2, paid_amount, allowed_amount
    FROM medical_claim JOIN service_category_mart USING (claim_id, claim_line_number)
    UNION ALL
    SELECT patient_id, dispensing_date, 'Pharmacy', NULL, paid_amount, allowed_amount
    FROM pharmacy_claim
)
GROUP BY ALL

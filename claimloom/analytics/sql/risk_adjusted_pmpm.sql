-- Uses: member_month_spend_wide, risk_score_mart
SELECT
    payer, year_month, count(*) AS member_months,
    CAST(avg(total_paid) AS DOUBLE) AS paid_pmpm,
    CAST(avg(payment_risk_score) AS DOUBLE) AS average_risk,
    paid_pmpm / nullif(average_risk, 0) AS adjusted_pmpm
FROM member_month_spend_wide JOIN risk_score_mart USING (patient_id)
WHERE year_month LIKE '2023%' AND payment_risk_score IS NOT NULL
GROUP BY payer, year_month

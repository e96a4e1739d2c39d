WITH counting AS (
    SELECT *, strftime(coalesce(claim_start_date, claim_end_date), '%Y%m') AS year_month
    FROM medical_claim
    QUALIFY claim_id IS NULL OR claim_line_number IS NULL OR 1 = row_number() OVER (
        PARTITION BY claim_id, claim_line_number, data_source, year_month, paid_date, paid_amount
    )
)
SELECT data_source, year_month, count(*) AS line_count, sum(coalesce(paid_amount, 0)) AS total_paid
FROM counting
GROUP BY ALL

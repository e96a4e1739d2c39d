WITH payments AS (
    SELECT
        'medical_claim' AS source_table, coalesce(claim_start_date, claim_end_date) AS served,
        paid_date, paid_amount
    FROM medical_claim
    UNION ALL
    SELECT 'pharmacy_claim', dispensing_date, paid_date, paid_amount FROM pharmacy_claim
), cells AS (
    SELECT
        source_table, strftime(served, '%Y%m') AS service_month,
        CAST(date_diff('month', served, paid_date) AS INTEGER) AS lag_months,
        sum(paid_amount) AS paid_amount
    FROM payments
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    sum(paid_amount) OVER (one_month ORDER BY lag_months) AS cumulative_paid,
    CAST(cumulative_paid AS DOUBLE) / nullif(sum(paid_amount) OVER one_month, 0) AS completion
FROM cells
WINDOW one_month AS (PARTITION BY source_table, service_month)

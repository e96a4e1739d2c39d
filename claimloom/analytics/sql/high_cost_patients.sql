-- Uses: patient_month_spend
WITH yearly AS (
    SELECT
        CAST(year_month[:4] AS INTEGER) AS calendar_year, patient_id,
        sum(coalesce(total_paid, 0)) AS total_paid
    FROM patient_month_spend
    WHERE patient_id IS NOT NULL AND year_month IS NOT NULL
    GROUP BY ALL
)
SELECT
    calendar_year, patient_id, row_number() OVER ranking AS spend_rank, total_paid,
    CAST(sum(total_paid) OVER ranking AS DOUBLE)
        / nullif(sum(total_paid) OVER whole_year, 0) AS cumulative_share
FROM yearly
WINDOW
    whole_year AS (PARTITION BY calendar_year),
    ranking AS (PARTITION BY calendar_year ORDER BY total_paid DESC, patient_id)
QUALIFY (spend_rank - 1) * 100 < count(*) OVER whole_year

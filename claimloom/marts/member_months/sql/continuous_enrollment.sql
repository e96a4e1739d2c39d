WITH spans AS (
    SELECT DISTINCT patient_id, enrollment_start_date AS first_day, enrollment_end_date AS last_day
    FROM eligibility
    WHERE patient_id IS NOT NULL AND enrollment_start_date <= enrollment_end_date
), openings AS (
    SELECT a.patient_id, a.first_day FROM spans a ANTI JOIN spans b
        ON a.patient_id = b.patient_id AND a.first_day - 1 BETWEEN b.first_day AND b.last_day
), closings AS (
    SELECT a.patient_id, a.last_day FROM spans a ANTI JOIN spans b
        ON a.patient_id = b.patient_id AND a.last_day + 1 BETWEEN b.first_day AND b.last_day
), periods AS (
    SELECT patient_id, first_day AS period_start, min(last_day) AS period_end
    FROM openings JOIN closings USING (patient_id)
    WHERE last_day >= first_day
    GROUP BY ALL
)
SELECT
    *,
    CAST(period_end - period_start + 1 AS INTEGER) AS covered_days,
    CAST(period_start - lag(period_end) OVER timeline - 1 AS INTEGER) AS gap_days
FROM periods
WINDOW timeline AS (PARTITION BY patient_id ORDER BY period_start)

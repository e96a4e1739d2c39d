WITH RECURSIVE fills AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id, drug_code ORDER BY day) AS number
    FROM (
        SELECT
            patient_id, replace(ndc_code, '.', '') AS drug_code, dispensing_date AS day,
            max(days_supply) AS supply
        FROM pharmacy_claim
        WHERE patient_id IS NOT NULL AND ndc_code IS NOT NULL AND dispensing_date IS NOT NULL
        GROUP BY ALL
        HAVING supply > 0 AND coalesce(min(quantity), 0) >= 0
    )
), covers AS (
    SELECT patient_id, drug_code, number, day AS opens, day + supply AS closes
    FROM fills WHERE number = 1
    UNION ALL
    SELECT
        fills.patient_id, fills.drug_code, fills.number,
        greatest(day, closes), greatest(day, closes) + supply
    FROM covers
    JOIN fills ON fills.patient_id = covers.patient_id AND fills.drug_code = covers.drug_code
        AND fills.number = covers.number + 1
), periods AS (
    SELECT
        patient_id, drug_code, year(day)::INT AS calendar_year, count(*) AS fills,
        min(day) AS first_fill_date, make_date(year(min(day)) + 1, 1, 1) AS next_year
    FROM fills
    GROUP BY 1, 2, 3
    HAVING count(*) >= 2
)
SELECT *, covered_days / period_days AS proportion_covered
FROM (
    SELECT
        patient_id, drug_code, calendar_year, fills, first_fill_date,
        (next_year - first_fill_date)::INT AS period_days,
        sum(greatest(least(closes, next_year) - greatest(opens, first_fill_date), 0))::INT
            AS covered_days
    FROM periods JOIN covers USING (patient_id, drug_code)
    GROUP BY ALL
)

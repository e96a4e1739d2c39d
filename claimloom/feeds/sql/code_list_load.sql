-- Uses: delivered_records
SELECT
    file_name, line_number, t[1] AS code, t[2] AS description,
    TRY_CAST(t[3] AS INTEGER) AS deprecated, TRY_CAST(t[4] AS DATE) AS deprecated_date
FROM (SELECT *, [if(x IN ('', 'null'), NULL, x) FOR x IN fields] AS t FROM delivered_records)
WHERE feed = 'code_list' AND line_number > 1 AND len(t) = 4 AND code IS NOT NULL
    AND (t[3] IS NULL OR t[3] SIMILAR TO '[-+]?[0-9]+' AND deprecated IS NOT NULL)
    AND (t[4] IS NULL OR len(t[4]) = 10 AND t[4] = CAST(deprecated_date AS VARCHAR))

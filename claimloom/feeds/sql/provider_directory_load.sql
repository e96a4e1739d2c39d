-- Uses: delivered_records
WITH released AS (
    SELECT DISTINCT ON (t[1]) t, file_name
    FROM (SELECT *, [nullif(x, '\N') FOR x IN fields] AS t FROM delivered_records)
    WHERE feed = 'provider' AND len(t) = 15 AND t[1] IS NOT NULL AND list_bool_and([
        x IS NULL OR len(x) = 10 AND x IS NOT DISTINCT FROM CAST(TRY_CAST(x AS DATE) AS VARCHAR)
        FOR x IN t[13:14]
    ])
    ORDER BY file_name DESC, line_number DESC
)
SELECT *, NULL AS file_name FROM provider ANTI JOIN released ON npi = t[1]
UNION ALL
SELECT
    t[1], t[2], t[3], t[4], t[5], t[6], t[7], t[8], t[9], t[10], t[11], t[12],
    CAST(t[13] AS DATE), CAST(t[14] AS DATE), t[15], file_name
FROM released

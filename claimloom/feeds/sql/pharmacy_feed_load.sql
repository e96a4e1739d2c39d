-- Uses: delivered_records
WITH named AS (
    SELECT line.file_name, line.line_number, len(line.fields) = len(header.fields) AS fits, [
        nullif(line.fields[list_position([lower(title) FOR title IN header.fields], name)], '')
        FOR name IN [
            'claim_id', 'claim_line_number', 'patient_id', 'member_id', 'prescribing_provider_npi',
            'dispensing_provider_npi', 'dispensing_date', 'ndc_code', 'quantity', 'days_supply',
            'refills', 'paid_date', 'paid_amount', 'allowed_amount', 'data_source'
        ]
    ] AS t
    FROM delivered_records line
    LEFT JOIN (FROM delivered_records WHERE line_number = 1) header USING (feed, file_name)
    WHERE feed = 'pharmacy_claim' AND line.line_number > 1 AND NOT line.is_empty
), assessed AS (
    SELECT *, coalesce(fits, false) AND t[1] IS NOT NULL AND t[2] IS NOT NULL AND list_bool_and(
        [
            x IS NULL OR x SIMILAR TO '[-+]?[0-9]+' AND TRY_CAST(x AS INTEGER) IS NOT NULL
            FOR x IN [t[2], t[9], t[10], t[11]]
        ] || [
            x IS NULL OR len(x) = 10 AND x IS NOT DISTINCT FROM CAST(TRY_CAST(x AS DATE) AS VARCHAR)
            FOR x IN [t[7], t[12]]
        ] || [
            x IS NULL OR x SIMILAR TO '[-+]?[0-9]+(\.[0-9]{1,6})?'
                AND TRY_CAST(x AS DECIMAL(28, 6)) IS NOT NULL
            FOR x IN [t[13], t[14]]
        ]
    ) AS accepted, if(accepted, t, NULL) AS v
    FROM named
)
SELECT
    file_name, line_number, accepted,
    v[1] AS claim_id, CAST(v[2] AS INTEGER) AS claim_line_number,
    v[3] AS patient_id, v[4] AS member_id,
    v[5] AS prescribing_provider_npi, v[6] AS dispensing_provider_npi,
    CAST(v[7] AS DATE) AS dispensing_date, v[8] AS ndc_code, CAST(v[9] AS INTEGER) AS quantity,
    CAST(v[10] AS INTEGER) AS days_supply, CAST(v[11] AS INTEGER) AS refills,
    CAST(v[12] AS DATE) AS paid_date, CAST(v[13] AS DECIMAL(28, 6)) AS paid_amount,
    CAST(v[14] AS DECIMAL(28, 6)) AS allowed_amount, v[15] AS data_source
FROM assessed

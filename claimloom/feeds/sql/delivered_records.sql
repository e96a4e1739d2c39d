-- Each delivered line as a list of fields; null if its quotes are out of place.
WITH lines AS (
    SELECT feed, file_name, line_number, if(
        line_number = 1 AND feed <> 'provider' AND unicode(line_text) = 65279,
        line_text[2:], line_text
    ) AS text
    FROM landing_line
)
SELECT feed, file_name, line_number, text = '' AS is_empty, if(
    regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+'),
    list_transform(
        regexp_extract_all(text || ',', '("([^"]|"")*"|[^",]*),', 1),
        lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
    ),
    NULL
) AS fields
FROM lines

-- Every CSV line but the headers, with its first two fields.
WITH fields AS (
    SELECT file_id, line_no,
           regexp_extract_all(raw_line || chr(10), '("(?:[^"\n]|"")*"?|[^,\n]*)[,\n]', 1) AS raw
    FROM training_csv
    WHERE line_no <> 1
),
unquoted AS (
    SELECT file_id, line_no,
           list_transform(raw, lambda field: nullif(
               CASE WHEN starts_with(field, '"')
                    THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                    ELSE field END, '')) AS texts
    FROM fields
)
SELECT file_id, line_no, texts[1] AS text, texts[2] AS label FROM unquoted

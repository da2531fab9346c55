-- (text, term, tf) for each different text of the relation "texts".
-- A dotted capital I lower-cases to an i and a combining dot, which DuckDB leaves out.
WITH tokens AS (
    SELECT text,
           unnest(regexp_extract_all(
               lower(replace(text, chr(304), 'i' || chr(775))), '[a-z0-9_]{2,}')) AS term
    FROM (SELECT DISTINCT text FROM texts)
)
SELECT text, term, count(*) AS tf
FROM tokens
WHERE term NOT IN (SELECT word FROM stop_words)
GROUP BY ALL

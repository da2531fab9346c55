WITH published AS (
    SELECT source, headline FROM ({{stream_ingest_feed}})
    UNION ALL
    SELECT 'synthetic', text FROM ({{csv_records}}) WHERE text IS NOT NULL
)
SELECT source, count(*) AS messages, count(DISTINCT headline) AS distinct_headlines
FROM published
GROUP BY source

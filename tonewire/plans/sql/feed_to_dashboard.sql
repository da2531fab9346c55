WITH models AS ({{newest_model}}),
texts AS (
    SELECT headline AS text, timestamp_ms
    FROM ({{stream_ingest_feed}})
    WHERE headline <> '' AND length(source) <= 50 AND timestamp_ms IS NOT NULL
)
SELECT epoch_ms(timestamp_ms - (timestamp_ms % 60000 + 60000) % 60000) AS time, {{three_counts}}
FROM texts JOIN ({{verdicts}}) USING (text)
GROUP BY time

WITH views (view_key, first_ms, last_ms) AS (
    SELECT 'last_hour', max(ingested_at) - 3600000, max(ingested_at) FROM sentiment_results
    UNION ALL
    SELECT 'days', epoch_ms(TIMESTAMP '2025-03-07 08:10:00'), epoch_ms(TIMESTAMP '2025-03-10 14:50:00')
    UNION ALL
    SELECT 'epoch', -43200000, 43200000
),
shown AS (SELECT * FROM views JOIN sentiment_results ON ingested_at BETWEEN first_ms AND last_ms)
SELECT view_key AS range_name, * EXCLUDE (view_key) FROM ({{all_panels}})

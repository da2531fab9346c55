SELECT source, count(*) AS n_rows, {{three_counts}}, max(ingested_at) AS latest_ms
FROM sentiment_results
GROUP BY source

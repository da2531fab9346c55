SELECT headline, ingested_at AS timestamp_ms, source,
       json_object('headline', headline, 'timestamp', ingested_at, 'source', source)::VARCHAR AS value
FROM sentiment_results

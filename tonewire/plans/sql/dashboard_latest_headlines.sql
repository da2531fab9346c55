SELECT epoch_ms(ingested_at) AS time, source, headline, sentiment,
       round(confidence::VARCHAR::DECIMAL(38, 30), 3)::DOUBLE AS confidence
FROM sentiment_results
ORDER BY ingested_at DESC, source, headline, sentiment, sentiment_results.confidence
LIMIT 50

SELECT headline, sentiment, confidence, ingested_at, source, count(*) AS copies
FROM sentiment_results
GROUP BY ALL

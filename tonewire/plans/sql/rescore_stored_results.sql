WITH models AS ({{newest_model}}),
texts AS (
    SELECT headline AS text, ingested_at, source, sentiment AS old_sentiment FROM sentiment_results
)
SELECT text AS headline, sentiment, confidence, ingested_at, source, old_sentiment
FROM texts JOIN ({{verdicts}}) USING (text)

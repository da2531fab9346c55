WITH models AS ({{newest_model}}),
texts AS (
    SELECT headline AS text, ingested_at, source FROM ({{valid_news}})
    EXCEPT
    SELECT headline, ingested_at, source FROM sentiment_results
)
SELECT headline, sentiment, confidence, ingested_at, source, false AS inserted FROM sentiment_results
UNION ALL
SELECT text, sentiment, confidence, ingested_at, source, true
FROM texts JOIN ({{verdicts}}) USING (text)

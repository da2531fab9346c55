WITH texts AS (SELECT headline AS text FROM sentiment_results)
SELECT term, sum(tf)::BIGINT AS occurrences
FROM texts JOIN ({{text_terms}}) USING (text)
GROUP BY term
QUALIFY 500 * sum(tf) >= sum(sum(tf)) OVER ()

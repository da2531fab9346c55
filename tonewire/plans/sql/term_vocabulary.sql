WITH texts AS ({{examples}})
SELECT term, sum(tf)::BIGINT AS occurrences, count(*) AS doc_freq,
       if(doc_freq < 2, 0, ln((SELECT count(*) + 1 FROM texts) / (doc_freq + 1))) AS idf
FROM texts JOIN ({{text_terms}}) USING (text)
GROUP BY term

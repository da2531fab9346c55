WITH texts AS ({{examples}})
SELECT bucket_no, count(DISTINCT sentence_id) AS doc_freq,
       if(doc_freq < 2, 0, ln((SELECT count(*) + 1 FROM texts) / (doc_freq + 1))) AS idf
FROM texts JOIN ({{hashed_terms}}) USING (text)
GROUP BY bucket_no

WITH weights AS ({{fit_bucket_idf}}),
texts AS (SELECT partition_id, msg_offset, headline AS text FROM ({{valid_news}}))
SELECT partition_id, msg_offset, bucket_no, sum(tf) * idf AS tfidf
FROM texts JOIN ({{hashed_terms}}) USING (text) JOIN weights USING (bucket_no)
WHERE idf > 0
GROUP BY partition_id, msg_offset, bucket_no, idf

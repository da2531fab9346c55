WITH texts AS (SELECT sentence_id, sentence AS text FROM labelled_sentences)
SELECT sentence_id, bucket_no, sum(tf)::BIGINT AS tf
FROM texts JOIN ({{hashed_terms}}) USING (text)
GROUP BY sentence_id, bucket_no

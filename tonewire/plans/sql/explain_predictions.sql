WITH models AS ({{newest_model}}),
texts AS (SELECT partition_id, msg_offset, headline AS text FROM ({{valid_news}})),
judged AS ({{verdicts}}),
best AS (
    SELECT text, term AS top_term,
           tf * idf * coefficients[list_position(class_labels, sentiment)] AS contribution
    FROM judged JOIN models USING (model_id) JOIN ({{hashed_terms}}) USING (text)
         JOIN model_weights USING (model_id, bucket_no)
    WHERE contribution > 0
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY contribution DESC, term) = 1
)
SELECT partition_id, msg_offset, sentiment, top_term, contribution
FROM texts JOIN judged USING (text) LEFT JOIN best USING (text)

WITH texts AS (SELECT headline AS text FROM sentiment_results),
used AS (
    SELECT term, bucket_no, sum(tf)::BIGINT AS occurrences
    FROM texts JOIN ({{hashed_terms}}) USING (text)
    GROUP BY ALL
),
strengths AS (
    SELECT bucket_no, unnest(class_labels) AS label, idf * unnest(coefficients) AS strength
    FROM ({{newest_model}}) JOIN model_weights USING (model_id)
)
SELECT label,
       row_number() OVER (PARTITION BY label ORDER BY strength DESC, occurrences DESC, term)::INTEGER
           AS term_rank,
       term, bucket_no, strength, occurrences
FROM used JOIN strengths USING (bucket_no)
WHERE strength > 0
QUALIFY term_rank <= 20

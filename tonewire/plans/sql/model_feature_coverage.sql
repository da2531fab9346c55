WITH texts AS (SELECT source, headline AS text FROM sentiment_results),
known_buckets AS (
    SELECT bucket_no FROM ({{newest_model}}) JOIN model_weights USING (model_id) WHERE idf > 0
),
counted AS (
    SELECT text, sum(tf) AS terms,
           sum(if(bucket_no IN (SELECT bucket_no FROM known_buckets), tf, 0)) AS known
    FROM ({{hashed_terms}})
    GROUP BY text
)
SELECT source, count(*) AS n_rows,
       coalesce(sum(terms), 0)::BIGINT AS occurrences,
       coalesce(sum(known), 0)::BIGINT AS known_occurrences,
       count(*) FILTER (coalesce(known, 0) = 0) AS blind_rows,
       sum(known) / sum(terms) AS coverage
FROM texts LEFT JOIN counted USING (text)
GROUP BY source

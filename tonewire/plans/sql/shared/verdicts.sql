-- (text, model_id, sentiment, confidence) for each different text of "texts" and each of "models".
WITH labels AS (
    SELECT model_id, generate_subscripts(class_labels, 1) AS place,
           unnest(class_labels) AS label, unnest(intercepts) AS intercept
    FROM models
),
evidence AS (
    SELECT text, model_id, place, sum(tf * idf * coefficients[place]) AS evidence
    FROM ({{hashed_terms}}) JOIN model_weights USING (bucket_no) JOIN labels USING (model_id)
    GROUP BY ALL
),
candidates AS (
    SELECT DISTINCT text, unnest((SELECT list(model_id) FROM models)) AS model_id FROM texts
),
scores AS (
    SELECT text, model_id, place, label, intercept + coalesce(evidence, 0) AS score
    FROM candidates JOIN labels USING (model_id) LEFT JOIN evidence USING (text, model_id, place)
)
SELECT text, model_id, first(label ORDER BY score DESC, place) AS sentiment,
       1 / sum(exp(score - best)) AS confidence
FROM (SELECT *, max(score) OVER (PARTITION BY text, model_id) AS best FROM scores)
GROUP BY text, model_id

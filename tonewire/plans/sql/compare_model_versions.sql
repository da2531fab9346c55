WITH models AS (
    SELECT *, row_number() OVER (ORDER BY saved_at DESC, model_id DESC) AS age
    FROM saved_models
    QUALIFY age <= 2
),
texts AS (SELECT headline AS text FROM ({{valid_news}})),
judged AS (SELECT text, age, sentiment, confidence FROM ({{verdicts}}) JOIN models USING (model_id))
SELECT earlier.sentiment AS old_sentiment, later.sentiment AS new_sentiment, count(*) AS messages,
       avg(earlier.confidence) AS mean_old_confidence, avg(later.confidence) AS mean_new_confidence
FROM texts JOIN judged AS earlier USING (text) JOIN judged AS later USING (text)
WHERE earlier.age = 2 AND later.age = 1
GROUP BY ALL

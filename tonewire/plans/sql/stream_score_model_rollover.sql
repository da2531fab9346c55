WITH models AS (
    SELECT *,
           if(row_number() OVER succession = 1, '-infinity'::TIMESTAMPTZ, saved_at) AS serves_from,
           lead(saved_at, 1, 'infinity'::TIMESTAMPTZ) OVER succession AS serves_until
    FROM saved_models
    WHERE model_id IN (SELECT model_id FROM model_weights)
    WINDOW succession AS (ORDER BY saved_at, model_id)
),
texts AS (SELECT *, headline AS text FROM ({{valid_news}}))
SELECT partition_id, msg_offset, model_id, sentiment, confidence
FROM texts JOIN ({{verdicts}}) USING (text) JOIN models USING (model_id)
WHERE appended_at >= serves_from AND appended_at < serves_until

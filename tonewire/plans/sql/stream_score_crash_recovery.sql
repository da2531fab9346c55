WITH models AS ({{newest_model}}),
texts AS (SELECT *, headline AS text FROM ({{valid_news}}))
SELECT partition_id, msg_offset, headline, sentiment, confidence, ingested_at, source
FROM texts JOIN ({{verdicts}}) USING (text)

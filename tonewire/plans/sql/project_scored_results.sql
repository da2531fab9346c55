SELECT row_id, headline, predicted_label AS sentiment, confidence, ingested_at, source
FROM ({{named_predictions}})

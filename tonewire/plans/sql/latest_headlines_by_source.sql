SELECT source,
       row_number() OVER (
           PARTITION BY source ORDER BY ingested_at DESC, headline, sentiment, confidence)::INTEGER
           AS row_no,
       epoch_ms(ingested_at) AS time, headline,
       CASE sentiment WHEN 'positive' THEN 'Positive' WHEN 'negative' THEN 'Negative'
                      WHEN 'neutral' THEN 'Neutral' ELSE sentiment END AS sentiment_text,
       (round(confidence::VARCHAR::DECIMAL(38, 30), 3) * 100)::DECIMAL(4, 1) || '%' AS confidence_text
FROM sentiment_results
QUALIFY row_no <= 50

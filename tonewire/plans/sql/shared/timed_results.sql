-- sentiment_results with the number and the start of their UTC minute, and their UTC day.
SELECT *,
       (ingested_at - (ingested_at % 60000 + 60000) % 60000) // 60000 AS minute_no,
       epoch_ms(minute_no * 60000) AS time,
       epoch_ms(ingested_at)::DATE AS event_day
FROM sentiment_results

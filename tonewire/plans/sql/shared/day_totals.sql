-- What each UTC day of sentiment_results holds, however its rows are spread over files.
SELECT event_day, count(*) AS n_rows,
       count(DISTINCT (headline, sentiment, confidence, ingested_at, source)) AS distinct_rows,
       sum(length(headline))::BIGINT AS headline_chars, avg(confidence) AS mean_confidence
FROM ({{timed_results}})
GROUP BY event_day

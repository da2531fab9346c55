SELECT source, event_day, count(*) AS n_rows, {{three_counts}},
       (positive - negative) / n_rows AS net_sentiment, avg(confidence) AS mean_confidence
FROM ({{timed_results}})
GROUP BY source, event_day

SELECT event_day, count(*) AS n_rows, min(ingested_at) AS first_ms, max(ingested_at) AS last_ms,
       count(DISTINCT source) AS sources
FROM ({{timed_results}})
GROUP BY event_day

WITH reports AS (
    SELECT source, count(*) OVER story > 1 AS is_shared,
           min(ingested_at) - min(min(ingested_at)) OVER story AS lag_ms
    FROM ({{timed_results}})
    WHERE source != 'synthetic'
    GROUP BY headline, event_day, source
    WINDOW story AS (PARTITION BY headline, event_day)
)
SELECT source, count(*) AS n_stories, count(*) FILTER (is_shared) AS shared_stories,
       count(*) FILTER (is_shared AND lag_ms = 0) AS first_stories,
       avg(lag_ms) FILTER (is_shared) / 1000 AS mean_lag_s
FROM reports
GROUP BY source

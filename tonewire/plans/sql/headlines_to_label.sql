WITH headlines AS (
    SELECT headline, min(event_day) AS event_day, min(confidence) AS confidence, count(*) AS n_rows
    FROM ({{timed_results}})
    WHERE source != 'synthetic' AND headline NOT IN (SELECT text FROM ({{examples}}))
    GROUP BY headline
)
SELECT event_day, row_number() OVER by_doubt::INTEGER AS priority, headline, confidence, n_rows
FROM headlines
WINDOW by_doubt AS (PARTITION BY event_day ORDER BY confidence, n_rows DESC, headline)
QUALIFY priority <= 20

WITH baseline AS (
    SELECT avg((label = 'positive')::INTEGER) AS positive,
           avg((label = 'negative')::INTEGER) AS negative,
           avg((label = 'neutral')::INTEGER) AS neutral
    FROM ({{examples}})
    WHERE label IN ('positive', 'negative', 'neutral')
),
days AS (
    SELECT event_day, count(*) AS n_rows,
           avg((sentiment = 'positive')::INTEGER) AS positive_share,
           avg((sentiment = 'negative')::INTEGER) AS negative_share,
           avg((sentiment = 'neutral')::INTEGER) AS neutral_share
    FROM ({{timed_results}})
    WHERE sentiment IN ('positive', 'negative', 'neutral')
    GROUP BY event_day
)
SELECT *, (abs(positive_share - (SELECT positive FROM baseline))
           + abs(negative_share - (SELECT negative FROM baseline))
           + abs(neutral_share - (SELECT neutral FROM baseline))) / 2 AS drift
FROM days

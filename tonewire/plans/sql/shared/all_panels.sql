-- The three panels for each view_key of a table views, from its rows in a table shown.
WITH minutes AS (
    SELECT view_key, epoch_ms(ingested_at - (ingested_at % 60000 + 60000) % 60000) AS time,
           {{three_counts}}
    FROM shown GROUP BY ALL
)
SELECT view_key, 'per_minute' AS panel,
       row_number() OVER (PARTITION BY view_key ORDER BY time)::INT AS row_no,
       time, positive, negative, neutral
FROM minutes
UNION ALL BY NAME
SELECT view_key, 'distribution' AS panel, 1 AS row_no, {{three_counts}}
FROM views LEFT JOIN shown USING (view_key) GROUP BY view_key
UNION ALL BY NAME
SELECT view_key, 'latest' AS panel,
       row_number() OVER (PARTITION BY view_key ORDER BY ingested_at DESC, source, headline,
                          sentiment, shown.confidence)::INT AS row_no,
       epoch_ms(ingested_at) AS time, source, headline, sentiment,
       round(shown.confidence::VARCHAR::DECIMAL(38, 30), 3)::DOUBLE AS confidence
FROM shown QUALIFY row_no <= 50

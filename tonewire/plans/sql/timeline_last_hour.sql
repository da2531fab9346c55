WITH chart AS ({{dashboard_sentiment_per_minute}}),
axis AS (
    SELECT unnest(generate_series(max(time) - INTERVAL 59 MINUTES, max(time), INTERVAL 1 MINUTE))
               AS time
    FROM chart
)
SELECT * FROM axis LEFT JOIN chart USING (time) ORDER BY time

WITH minutes AS (
    SELECT minute_no, time, count(*) AS n_rows, {{three_counts}}
    FROM ({{timed_results}})
    GROUP BY minute_no, time
),
hours AS (
    SELECT time, (sum(n_rows) OVER last_hour)::BIGINT AS n_rows,
           (sum(positive) OVER last_hour)::BIGINT AS positive,
           (sum(negative) OVER last_hour)::BIGINT AS negative
    FROM minutes
    WINDOW last_hour AS (ORDER BY minute_no RANGE BETWEEN 59 PRECEDING AND CURRENT ROW)
)
SELECT *, (positive - negative) / n_rows AS net_sentiment FROM hours

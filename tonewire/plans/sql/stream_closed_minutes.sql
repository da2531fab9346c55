WITH timed AS (
    SELECT ingested_at - (ingested_at % 60000 + 60000) % 60000 AS minute_ms,
           epoch_us(appended_at) > (minute_ms + 60000 + 3600000) * 1000 AS is_late
    FROM ({{valid_news}})
)
SELECT epoch_ms(minute_ms) AS time, count(*) FILTER (NOT is_late) AS on_time,
       count(*) FILTER (is_late) AS late
FROM timed
GROUP BY minute_ms

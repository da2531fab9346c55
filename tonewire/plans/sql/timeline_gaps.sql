WITH active AS (
    SELECT minute_no, lag(minute_no) OVER (ORDER BY minute_no) + 1 AS first_silent
    FROM (SELECT DISTINCT minute_no FROM ({{timed_results}}) WHERE source <> 'synthetic')
)
SELECT epoch_ms(first_silent * 60000) AS gap_start, epoch_ms(minute_no * 60000) AS gap_end,
       minute_no - first_silent AS gap_minutes
FROM active
WHERE minute_no > first_silent

WITH hours AS (
    SELECT source, floor(minute_no / 60)::BIGINT AS hour_no, count(*) AS n_rows, {{three_counts}}
    FROM ({{timed_results}})
    GROUP BY source, hour_no
),
compared AS (
    SELECT *, coalesce(sum(n_rows) OVER day_before, 0)::BIGINT AS baseline_rows,
           sum(negative) OVER day_before AS baseline_negative,
           (negative + baseline_negative) / (n_rows + baseline_rows) AS pooled
    FROM hours
    WINDOW day_before AS (
        PARTITION BY source ORDER BY hour_no RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING
    )
)
SELECT source, epoch_ms(hour_no * 3600000) AS time, n_rows, negative / n_rows AS negative_share,
       baseline_rows, baseline_negative / baseline_rows AS baseline_share,
       (negative_share - baseline_share)
           / nullif(sqrt(pooled * (1 - pooled) * (1 / n_rows + 1 / baseline_rows)), 0) AS z_score,
       coalesce(n_rows >= 20 AND baseline_rows >= 20 AND round(abs(z_score), 9) >= 3, false) AS alert
FROM compared

WITH news AS ({{valid_news}}),
allowances AS (SELECT unnest([0, 60, 600, 3600, 86400, 604800])::BIGINT AS allowance_s)
SELECT allowance_s, count(ingested_at) AS late,
       count(ingested_at) / (SELECT nullif(count(*), 0) FROM news) AS late_share,
       count(DISTINCT ingested_at - (ingested_at % 60000 + 60000) % 60000) AS minutes_hit
FROM allowances LEFT JOIN news ON epoch_ms(appended_at) - ingested_at > allowance_s * 1000
GROUP BY allowance_s

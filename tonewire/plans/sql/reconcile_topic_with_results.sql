WITH sent AS (
    SELECT headline, ingested_at, source, count(*) AS m, min(appended_at) AS first_at
    FROM ({{valid_news}})
    GROUP BY ALL
),
stored AS (SELECT headline, ingested_at, source, count(*) AS copies FROM sentiment_results GROUP BY ALL),
stories AS (
    SELECT first_at, m, coalesce(copies, 0) AS r
    FROM sent LEFT JOIN stored USING (headline, ingested_at, source)
)
SELECT date_trunc('hour', timezone('UTC', first_at)) AS hour_start,
       sum(m)::BIGINT AS messages, sum(r)::BIGINT AS stored_rows,
       sum(greatest(m - r, 0))::BIGINT AS lost, sum(greatest(r - m, 0))::BIGINT AS surplus
FROM stories
GROUP BY hour_start

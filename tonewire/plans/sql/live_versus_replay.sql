SELECT origin, sentiment, count(*) AS n_rows, count(DISTINCT headline) AS distinct_headlines,
       count(*) / sum(count(*)) OVER (PARTITION BY origin) AS origin_share,
       avg(confidence) AS mean_confidence
FROM (SELECT *, if(source = 'synthetic', 'replay', 'live') AS origin FROM sentiment_results)
GROUP BY origin, sentiment

SELECT sentiment, count(headline) AS n_rows,
       100 * count(headline) / nullif(sum(count(headline)) OVER (), 0) AS share_pct
FROM (SELECT unnest(['positive', 'negative', 'neutral']) AS sentiment)
     LEFT JOIN sentiment_results USING (sentiment)
GROUP BY sentiment

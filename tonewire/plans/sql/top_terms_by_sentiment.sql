WITH texts AS (SELECT event_day, sentiment, headline AS text FROM ({{timed_results}}))
SELECT event_day, sentiment,
       row_number() OVER (PARTITION BY event_day, sentiment ORDER BY count(*) DESC, term)::INTEGER
           AS term_rank,
       term, count(*) AS n_rows
FROM texts JOIN ({{text_terms}}) USING (text)
GROUP BY event_day, sentiment, term
QUALIFY term_rank <= 10

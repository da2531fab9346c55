WITH texts AS (SELECT doc_id, text FROM documents WHERE text IS NOT NULL),
tokens AS (
    SELECT doc_id,
           unnest(regexp_extract_all(
               lower(replace(text, chr(304), 'i' || chr(775))), '[a-z0-9_]{2,}')) AS term
    FROM texts
),
counted AS (
    SELECT doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM tokens
    WHERE term NOT IN (SELECT word FROM stop_words)
    GROUP BY doc_id, term
),
weighted AS (
    SELECT *, tf * ln((SELECT count(*) + 1 FROM texts) / (df + 1)) AS tfidf FROM counted WHERE df >= 2
)
SELECT doc_id,
       row_number() OVER (PARTITION BY doc_id ORDER BY round(tfidf, 9) DESC, term)::INTEGER
           AS term_rank,
       term, tf, tfidf
FROM weighted
WHERE tfidf > 0
QUALIFY term_rank <= 5

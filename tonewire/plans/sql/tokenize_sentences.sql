WITH tokenized AS (
    SELECT sentence_id,
           regexp_extract_all(lower(replace(sentence, chr(304), 'i' || chr(775))), '[a-z0-9_]{2,}')
               AS tokens,
           (SELECT coalesce(list(word), []) FROM stop_words) AS stopped
    FROM labelled_sentences
    WHERE sentence IS NOT NULL
)
SELECT sentence_id, tokens,
       list_filter(tokens, lambda token: NOT list_contains(stopped, token)) AS terms
FROM tokenized

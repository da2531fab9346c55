SELECT sentence_id, sentence AS text, sentiment AS label
FROM labelled_sentences
WHERE sentence IS NOT NULL AND sentiment IS NOT NULL

SELECT file_id,
       bool_or(line_no = 1 AND raw_line IN ('Sentence,Sentiment', chr(65279) || 'Sentence,Sentiment'))
           AS header_ok,
       count(*) FILTER (line_no <> 1) AS records,
       count(*) FILTER (line_no <> 1 AND text IS NULL) AS no_sentence,
       count(text) FILTER (label IS NULL) AS no_label,
       count(text) FILTER (label IS NOT NULL) AS usable,
       count(*) FILTER (length(text) <= 5) AS too_short
FROM training_csv LEFT JOIN ({{csv_records}}) USING (file_id, line_no)
GROUP BY file_id

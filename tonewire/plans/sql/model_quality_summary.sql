WITH predictions AS ({{labelled_predictions}})
SELECT * FROM ({{overall_scores}})

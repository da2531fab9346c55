SELECT model_id, true_label, predicted_label, count(*) AS n_rows
FROM ({{labelled_predictions}})
GROUP BY ALL

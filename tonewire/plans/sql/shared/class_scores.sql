-- Counts and scores of each label of each model in the relation "predictions".
SELECT model_id, label,
       count(*) FILTER (true_label = label) AS support,
       count(*) FILTER (predicted_label = label) AS predicted,
       count(*) FILTER (true_label = label AND predicted_label = label) AS correct,
       coalesce(correct / nullif(predicted, 0), 0) AS class_precision,
       coalesce(correct / nullif(support, 0), 0) AS class_recall,
       coalesce(2 * correct / nullif(predicted + support, 0), 0) AS f1
FROM (SELECT model_id, true_label, predicted_label, unnest(class_labels) AS label FROM predictions)
GROUP BY model_id, label

-- The quality of each model in the relation "predictions".
SELECT model_id, sum(support)::BIGINT AS n_rows, sum(correct) / sum(support) AS accuracy,
       sum(f1 * support) / sum(support) AS weighted_f1, avg(f1) AS macro_f1
FROM ({{class_scores}})
GROUP BY model_id

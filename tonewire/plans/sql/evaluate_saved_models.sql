WITH models AS (SELECT * FROM saved_models WHERE model_id IN (SELECT model_id FROM model_weights)),
texts AS ({{examples}}),
predictions AS (
    SELECT model_id, class_labels, label AS true_label, sentiment AS predicted_label
    FROM texts JOIN ({{verdicts}}) USING (text) JOIN models USING (model_id)
    WHERE list_contains(class_labels, label)
)
SELECT * FROM ({{overall_scores}})

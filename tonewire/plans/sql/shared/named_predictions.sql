-- scored_rows with their model's labels, the predicted label and the confidence.
SELECT scored_rows.*, class_labels,
       CASE WHEN prediction > -1 AND prediction < len(class_labels)
            THEN class_labels[trunc(prediction)::INTEGER + 1] ELSE 'unknown' END AS predicted_label,
       list_max(probability) AS confidence
FROM scored_rows LEFT JOIN saved_models USING (model_id)

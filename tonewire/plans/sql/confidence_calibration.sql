WITH bands AS (
    SELECT model_id, least(floor(10 * confidence), 9)::INTEGER AS band, count(*) AS n_rows,
           avg(confidence) AS mean_confidence,
           count(*) FILTER (predicted_label = true_label) AS correct
    FROM ({{labelled_predictions}})
    WHERE confidence IS NOT NULL
    GROUP BY ALL
)
SELECT model_id, band, n_rows, mean_confidence, correct / n_rows AS accuracy,
       sum(n_rows) OVER above / sum(n_rows) OVER (PARTITION BY model_id) AS coverage,
       sum(correct) OVER above / sum(n_rows) OVER above AS accuracy_above
FROM bands
WINDOW above AS (PARTITION BY model_id ORDER BY band DESC)

WITH classes AS (
    SELECT label,
           (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::INTEGER AS label_index,
           sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
    FROM ({{read_training_csv}})
    GROUP BY label
)
SELECT sentence_id, label, label_index, coalesce(weight, 1) AS weight
FROM ({{examples}}) LEFT JOIN classes USING (label)

SELECT label, count(*) AS n_rows,
       (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::INTEGER AS label_index,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM ({{examples}})
GROUP BY label

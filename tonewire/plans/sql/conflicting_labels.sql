WITH votes AS (
    SELECT text, label, count(*) AS n, n = max(count(*)) OVER (PARTITION BY text) AS leads
    FROM ({{examples}})
    GROUP BY text, label
)
SELECT text, sum(n)::BIGINT AS n_rows, count(*) AS n_labels,
       CASE WHEN count(*) FILTER (leads) = 1 THEN min(label) FILTER (leads) END AS commonest_label,
       max(n) / sum(n) AS agreement
FROM votes
GROUP BY text
HAVING count(*) > 1

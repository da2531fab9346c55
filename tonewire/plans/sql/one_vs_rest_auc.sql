-- The rank-sum form of the AUC, in which equal scores share their mean rank.
WITH by_label AS (
    SELECT model_id, label, true_label = label AS member, probability[place] AS score
    FROM (SELECT *, unnest(class_labels) AS label, generate_subscripts(class_labels, 1) AS place
          FROM ({{labelled_predictions}}))
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_id, label ORDER BY score NULLS LAST)
              + (count(*) OVER (PARTITION BY model_id, label, score) - 1) / 2 AS mean_rank
    FROM by_label
)
SELECT model_id, label,
       count(score) FILTER (member) AS members,
       count(score) FILTER (NOT member) AS non_members,
       (sum(mean_rank) FILTER (member AND score IS NOT NULL) - members * (members + 1) / 2)
           / nullif(members * non_members, 0) AS auc
FROM ranked
GROUP BY model_id, label

WITH faults AS (
    SELECT poll_id, count(*) AS n_bad FROM ({{feed_elements}}) WHERE NOT good GROUP BY poll_id
)
SELECT poll_id, http_status,
       CASE WHEN body IS NULL THEN 'failed'
            WHEN elements IS NULL THEN 'not_array'
            WHEN len(elements) = 0 THEN 'empty'
            WHEN n_bad > 0 THEN 'bad_item'
            ELSE 'ok' END AS outcome,
       coalesce(len(elements), 0) AS n_items,
       coalesce(n_bad, 0) AS bad_items
FROM ({{poll_arrays}}) LEFT JOIN faults USING (poll_id)

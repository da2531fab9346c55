-- Every array element of every poll, and whether it is a good item.
WITH elements AS (
    SELECT poll_id, session_id, polled_at,
           (generate_subscripts(elements, 1) - 1)::INTEGER AS item_pos, unnest(elements) AS item
    FROM ({{poll_arrays}})
)
SELECT poll_id, session_id, polled_at, item_pos,
       try_cast(item ->> '$.id' AS BIGINT) AS article_id,
       item ->> '$.headline' AS headline,
       try(try_cast(item ->> '$.datetime' AS BIGINT) * 1000) AS timestamp_ms,
       item ->> '$.source' AS source,
       coalesce(json_type(item, '$.id') IN ('BIGINT', 'UBIGINT') AND article_id IS NOT NULL
                AND json_type(item, '$.datetime') IN ('BIGINT', 'UBIGINT')
                AND json_type(item, '$.headline') = 'VARCHAR'
                AND json_type(item, '$.source') = 'VARCHAR', false) AS good
FROM elements

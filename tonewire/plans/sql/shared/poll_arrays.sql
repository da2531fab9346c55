-- Every poll with its body's elements; null unless the body is a JSON array.
SELECT *,
       CASE WHEN json_valid(body) THEN
           CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END
       END AS elements
FROM feed_polls

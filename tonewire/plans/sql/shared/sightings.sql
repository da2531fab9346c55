-- The items of the polls that have no bad one.
SELECT * FROM ({{feed_elements}}) QUALIFY bool_and(good) OVER (PARTITION BY poll_id)

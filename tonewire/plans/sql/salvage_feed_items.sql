SELECT poll_id, item_pos, article_id, headline, timestamp_ms, source
FROM ({{feed_elements}})
WHERE good

SELECT article_id, poll_id, headline, timestamp_ms, source
FROM ({{sightings}})
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY polled_at, poll_id, item_pos) = 1

SELECT session_id, article_id, headline, timestamp_ms, source,
       json_object('headline', headline, 'timestamp', timestamp_ms, 'source', source)::VARCHAR AS value
FROM ({{sightings}})
QUALIFY row_number() OVER (
    PARTITION BY session_id, article_id ORDER BY polled_at, poll_id, item_pos) = 1

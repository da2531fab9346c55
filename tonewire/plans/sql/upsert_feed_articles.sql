SELECT article_id, headline, timestamp_ms, source,
       timezone('UTC', min(polled_at) OVER article) AS first_seen,
       timezone('UTC', polled_at) AS last_seen,
       count(*) OVER article AS sightings
FROM ({{sightings}})
WINDOW article AS (PARTITION BY article_id)
QUALIFY row_number() OVER (article ORDER BY polled_at DESC, poll_id DESC, item_pos DESC) = 1

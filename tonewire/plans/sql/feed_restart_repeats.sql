WITH activity AS (
    SELECT session_id, count(*) AS polls,
           count(*) FILTER (outcome IN ('ok', 'empty')) AS accepted_polls
    FROM feed_polls JOIN ({{feed_poll_outcomes}}) USING (poll_id)
    GROUP BY session_id
),
seen AS (
    SELECT session_id, article_id,
           first(session_id) OVER (PARTITION BY article_id ORDER BY polled_at, poll_id) AS origin
    FROM ({{sightings}})
)
SELECT session_id, polls, accepted_polls, count(article_id) AS n_items,
       count(DISTINCT article_id) AS published,
       count(DISTINCT article_id) FILTER (origin <> session_id) AS republished
FROM activity LEFT JOIN seen USING (session_id)
GROUP BY session_id, polls, accepted_polls

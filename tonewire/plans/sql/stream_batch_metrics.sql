SELECT time_bucket(INTERVAL 10 SECONDS, timezone('UTC', appended_at)) AS interval_start,
       count(*) AS messages, count(*) - count(reason) AS accepted, count(reason) AS rejected,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS n_bytes
FROM ({{decoded_messages}})
GROUP BY interval_start

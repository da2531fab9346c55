SELECT partition_id, msg_offset, headline, ingested_at, source
FROM ({{valid_news}})
WINDOW story AS (
    PARTITION BY headline, ingested_at, source ORDER BY appended_at, partition_id, msg_offset)
QUALIFY coalesce(epoch_us(appended_at) - lag(epoch_us(appended_at)) OVER story > 3600000000, true)

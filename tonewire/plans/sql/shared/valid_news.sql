SELECT partition_id, msg_offset, appended_at, headline, ingested_at,
       coalesce(source, 'unknown') AS source
FROM ({{decoded_messages}})
WHERE reason IS NULL

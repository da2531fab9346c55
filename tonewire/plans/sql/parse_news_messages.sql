SELECT partition_id, msg_offset, headline AS text, ingested_at, source, 'neutral' AS label
FROM ({{decoded_messages}})
WHERE headline <> ''

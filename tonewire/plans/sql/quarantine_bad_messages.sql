SELECT partition_id, msg_offset, reason, octet_length(value) AS n_bytes
FROM ({{decoded_messages}})
WHERE reason IS NOT NULL

-- uses: decoded_messages, message_members
WITH found AS (
    SELECT topic, msg_partition, msg_offset, '$.' || key AS path, type, text FROM message_members
    UNION ALL
    SELECT topic, msg_partition, msg_offset, '$', document_type, try(document ->> '$')
    FROM decoded_messages ANTI JOIN message_members USING (topic, msg_partition, msg_offset)
)
SELECT topic, msg_partition, msg_offset, path,
       CASE WHEN type IS NULL THEN 'invalid' WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number' ELSE lower(type) END AS kind,
       IF(kind IN ('string', 'boolean'), text, NULL) AS text_value,
       IF(kind = 'number', text, NULL)::DOUBLE AS number_value,
       CASE kind WHEN 'array' THEN json_array_length(text)
                 WHEN 'object' THEN list_unique(json_keys(text)) END::INT AS n_children
FROM found

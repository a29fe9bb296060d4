-- The top-level keys of every message that is an object; of a repeated key the last.
-- uses: decoded_messages
SELECT topic, msg_partition, msg_offset, msg_time, key, type, value ->> '$' AS text,
       IF(type IN ('DOUBLE', 'BIGINT', 'UBIGINT'), text, NULL) AS number
FROM decoded_messages, json_each(IF(document_type = 'OBJECT', document, '{}'))
QUALIFY id = max(id) OVER (PARTITION BY topic, msg_partition, msg_offset, key)

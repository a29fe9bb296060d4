-- Casting bytes to text escapes the unprintable ones, and casting back restores them.
SELECT topic, msg_partition, msg_offset,
       len(regexp_extract_all(msg_value::VARCHAR, 'token=[A-Za-z0-9_-]+'))::INT AS n_masked,
       regexp_replace(msg_value::VARCHAR, 'token=[A-Za-z0-9_-]+', 'token=***', 'g')::BLOB
           AS msg_value
FROM topic_messages WHERE n_masked > 0

-- Every message with its value as text and the JSON type of that text.
SELECT * REPLACE (make_timestamp(epoch_us(msg_time)) AS msg_time),
       try(decode(msg_value)) AS document, try(json_type(document)) AS document_type
FROM topic_messages

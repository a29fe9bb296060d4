SELECT topic, msg_partition, msg_offset, make_timestamp(epoch_us(msg_time)) AS msg_time,
       msg_time_type, msg_key, msg_value
FROM topic_messages

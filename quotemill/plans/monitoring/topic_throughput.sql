SELECT topic, msg_partition, date_trunc('hour', make_timestamp(epoch_us(msg_time))) AS hour_start,
       count(*) AS n_messages, count(*) - count(msg_key) AS n_keyless,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS n_bytes,
       coalesce(max(octet_length(msg_value)), 0) AS max_bytes,
       count(*) / sum(count(*)) OVER (PARTITION BY topic, hour_start) AS share
FROM topic_messages GROUP BY topic, msg_partition, hour_start

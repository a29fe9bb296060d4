-- uses: parsed_messages
SELECT failed.topic, failed.msg_partition, failed.msg_offset, failed.symbol,
       failed.msg_time AS failed_at, min(healed.msg_time) AS recovered_at
FROM parsed_messages AS failed
LEFT JOIN (SELECT * FROM parsed_messages WHERE is_valid) AS healed
    ON healed.symbol = failed.symbol AND healed.msg_time > failed.msg_time
    AND healed.msg_time <= failed.msg_time + INTERVAL 10 MINUTE
WHERE failed.is_error AND failed.symbol IS NOT NULL
GROUP BY ALL

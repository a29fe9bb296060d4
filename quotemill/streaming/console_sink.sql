-- uses: parsed_messages
SELECT row_number() OVER (ORDER BY (msg_time, topic, msg_partition, msg_offset) DESC)::INT AS rank,
       topic, msg_partition, msg_offset, symbol, price, high, low, open, time_text AS timestamp
FROM parsed_messages
QUALIFY rank <= 20

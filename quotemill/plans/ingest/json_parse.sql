-- uses: parsed_messages
SELECT topic, msg_partition, msg_offset, symbol, price, high, low, open, time_text AS timestamp,
       well_formed
FROM parsed_messages

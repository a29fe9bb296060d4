-- uses: parsed_messages
SELECT topic, msg_partition, msg_offset, symbol, shift::INT AS offset_minutes,
       timestamp AS quote_time, timestamp - to_minutes(shift) AS corrected_time
FROM (SELECT *, unnest(generate_series(-720, 840, 15)) AS shift FROM parsed_messages WHERE is_valid)
WHERE shift <> 0 AND abs(epoch_us(corrected_time) - epoch_us(msg_time)) <= 5000000

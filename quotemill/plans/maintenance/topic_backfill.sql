-- uses: parsed_messages, quote_clean
SELECT topic, msg_partition, msg_offset, symbol, price, high, low, open, timestamp
FROM parsed_messages AS sent
WHERE is_valid AND NOT EXISTS (
    SELECT 1 FROM quote_clean AS known
    WHERE known.symbol = sent.symbol AND known.timestamp = sent.timestamp
        AND known.price = sent.price AND known.high IS NOT DISTINCT FROM sent.high
        AND known.low IS NOT DISTINCT FROM sent.low AND known.open IS NOT DISTINCT FROM sent.open
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol, price, high, low, open, timestamp
    ORDER BY msg_time, topic, msg_partition, msg_offset
)

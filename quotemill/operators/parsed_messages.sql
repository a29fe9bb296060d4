-- Every message with its landed fields, its time as an instant and whether it is a valid quote.
-- uses: decoded_messages, message_members
WITH fields AS (
    SELECT topic, msg_partition, msg_offset,
           map(list(key), list(text)) AS texts, map(list(key), list(number)) AS numbers,
           bool_or(key IN ('price', 'high', 'low', 'open') AND type <> 'NULL' AND number IS NULL)
               AS mistyped
    FROM message_members GROUP BY ALL
)
SELECT topic, msg_partition, msg_offset, msg_time, document, document_type,
       texts['symbol'] AS symbol, numbers['price']::FLOAT AS price, numbers['high']::FLOAT AS high,
       numbers['low']::FLOAT AS low, numbers['open']::FLOAT AS open,
       numbers['price']::DOUBLE AS sent_price, texts['timestamp'] AS time_text,
       CASE WHEN regexp_full_match(time_text,
                ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)? *')
            THEN IF(regexp_matches(time_text, '[+-]\d\d:\d\d'),
                    try_cast(trim(time_text) AS TIMESTAMPTZ) AT TIME ZONE 'UTC',
                    try_cast(trim(time_text) AS TIMESTAMP))
       END AS timestamp,
       texts['error'] AS error, coalesce(map_contains(texts, 'error'), false) AS is_error,
       coalesce(document_type = 'OBJECT', false) AND mistyped IS NOT TRUE AS well_formed,
       coalesce(symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(price) AND price > 0,
                false) AS is_valid
FROM decoded_messages LEFT JOIN fields USING (topic, msg_partition, msg_offset)

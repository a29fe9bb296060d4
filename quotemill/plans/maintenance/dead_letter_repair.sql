-- uses: parsed_messages
WITH letters AS (
    SELECT topic, msg_partition, msg_offset,
           IF(try(json_array_length(document)) = 1, (document -> 0)::VARCHAR, document) AS unwrapped
    FROM parsed_messages WHERE NOT is_valid AND NOT is_error
),
members AS (
    SELECT topic, msg_partition, msg_offset,
           translate(key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name,
           value ->> '$' AS text,
           IF(type IN ('DOUBLE', 'BIGINT', 'UBIGINT') OR regexp_full_match(text, '-?\d+(\.\d+)?'),
              text, NULL)::FLOAT AS number
    FROM letters, json_each(IF(try(json_type(unwrapped)) = 'OBJECT', unwrapped, '{}'))
    QUALIFY id = max(id) OVER (PARTITION BY topic, msg_partition, msg_offset, name)
),
fields AS (
    SELECT topic, msg_partition, msg_offset,
           map(list(name), list(text)) AS texts, map(list(name), list(number)) AS numbers
    FROM members GROUP BY ALL
),
recovered AS (
    SELECT topic, msg_partition, msg_offset, texts['symbol'] AS symbol, numbers['price'] AS price,
           numbers['high'] AS high, numbers['low'] AS low, numbers['open'] AS open,
           texts['timestamp'] AS time_text,
           CASE WHEN regexp_full_match(time_text, '\d{10}')
                THEN make_timestamp(time_text::BIGINT * 1000000)
                WHEN regexp_full_match(time_text,
                    ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)? *')
                THEN IF(regexp_matches(time_text, '[+-]\d\d:\d\d'),
                        try_cast(trim(time_text) AS TIMESTAMPTZ) AT TIME ZONE 'UTC',
                        try_cast(trim(time_text) AS TIMESTAMP))
           END AS timestamp
    FROM fields
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(price) AND price > 0
)
SELECT topic, msg_partition, msg_offset, symbol IS NOT NULL AS repaired,
       symbol, price, high, low, open, timestamp
FROM letters LEFT JOIN recovered USING (topic, msg_partition, msg_offset)

-- uses: parsed_messages
WITH moves AS (
    SELECT *, 100 * (price::DOUBLE - open) / open AS change_pct
    FROM parsed_messages WHERE is_valid AND isfinite(open) AND open > 0
)
SELECT symbol, timestamp::DATE AS day, IF(change_pct > 0, 'up', 'down') AS side,
       msg_time AS alerted_at, price, change_pct
FROM moves WHERE abs(change_pct) >= 1
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol, day, side ORDER BY msg_time, topic, msg_partition, msg_offset
)

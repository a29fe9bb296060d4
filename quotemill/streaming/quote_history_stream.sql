-- uses: parsed_messages
WITH on_time AS (
    SELECT DISTINCT symbol, price, high, low, open, timestamp,
           time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start
    FROM parsed_messages
    WHERE is_valid AND timestamp <= msg_time AND timestamp > msg_time - INTERVAL 10 MINUTE
)
SELECT symbol, window_start, first(price ORDER BY timestamp, price) AS bar_open,
       max(price) AS bar_high, min(price) AS bar_low,
       last(price ORDER BY timestamp, price) AS bar_close, count(*) AS n_quotes
FROM on_time
WHERE window_start + INTERVAL 15 MINUTE <= (SELECT max(timestamp) FROM on_time)
GROUP BY ALL

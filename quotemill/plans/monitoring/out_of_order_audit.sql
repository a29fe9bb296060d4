-- uses: parsed_messages
WITH lagging AS (
    SELECT symbol, greatest(0, max(epoch_us(timestamp)) OVER earlier - epoch_us(timestamp)) / 1e6
               AS behind_s
    FROM parsed_messages WHERE is_valid
    WINDOW earlier AS (
        PARTITION BY symbol ORDER BY msg_time, topic, msg_partition, msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT symbol, count(*) AS n_quotes, count(*) FILTER (behind_s > 0) AS n_behind,
       count(*) FILTER (behind_s > 600) AS n_too_late, max(behind_s) AS max_behind_s
FROM lagging GROUP BY symbol

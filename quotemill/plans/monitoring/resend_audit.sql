-- uses: parsed_messages
WITH sendings AS (
    SELECT count(*) AS copies, min(msg_time) AS first_sent,
           date_diff('microsecond', first_sent, max(msg_time)) / 1e6 AS delay_s
    FROM parsed_messages WHERE is_valid GROUP BY symbol, price, high, low, open, timestamp
)
SELECT first_sent::DATE AS day, count(*) AS n_quotes, count(*) FILTER (copies > 1) AS n_resent,
       count(*) FILTER (delay_s > 600) AS n_resent_late,
       sum(copies)::BIGINT - n_quotes AS n_surplus, max(delay_s) AS max_delay_s
FROM sendings GROUP BY day

-- uses: quote_clean, parsed_messages
WITH merged AS (
    SELECT symbol, price, high, low, open, timestamp, bool_or(is_landed) AS was_known
    FROM (
        SELECT *, true AS is_landed FROM quote_clean
        UNION ALL
        SELECT symbol, price, high, low, open, timestamp, false FROM parsed_messages WHERE is_valid
    )
    GROUP BY ALL
)
SELECT symbol, timestamp::DATE AS day, first(price ORDER BY timestamp, price) AS bar_open,
       max(price) AS bar_high, min(price) AS bar_low,
       last(price ORDER BY timestamp, price) AS bar_close, count(*) AS n_quotes,
       CASE WHEN bool_and(was_known) THEN 'unchanged'
            WHEN bool_or(was_known) THEN 'updated' ELSE 'inserted' END AS action
FROM merged GROUP BY ALL

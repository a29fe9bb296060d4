-- uses: quote_clean
SELECT symbol, timestamp::DATE AS day, first(price ORDER BY timestamp, price) AS bar_open,
       max(price) AS bar_high, min(price) AS bar_low,
       last(price ORDER BY timestamp, price) AS bar_close, count(*) AS n_quotes
FROM quote_clean GROUP BY ALL

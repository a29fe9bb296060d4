-- uses: ticks
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp)
              - row_number() OVER (PARTITION BY symbol, price ORDER BY timestamp) AS others_before
    FROM ticks
)
SELECT symbol, min(timestamp) AS valid_from,
       lead(valid_from) OVER (PARTITION BY symbol ORDER BY valid_from) AS valid_to,
       max(timestamp) AS last_seen, price, count(*) AS n_ticks, count(*) >= 10 AS frozen
FROM numbered GROUP BY symbol, price, others_before

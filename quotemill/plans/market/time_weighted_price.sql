-- uses: ticks
WITH weighted AS (
    SELECT *, epoch_us(least(
               lead(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp),
               day + INTERVAL 1 DAY, timestamp + INTERVAL 300 SECOND
           )) - epoch_us(timestamp) AS weight
    FROM ticks
)
SELECT symbol, day, count(*) AS n_ticks, sum(weight) / 1e6 AS covered_s,
       sum(price::DOUBLE * weight) / sum(weight) AS twap
FROM weighted GROUP BY ALL

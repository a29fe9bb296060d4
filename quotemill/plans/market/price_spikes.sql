-- uses: ticks
SELECT symbol, timestamp, price, median(price::DOUBLE) OVER nearby AS local_median,
       price / local_median - 1 AS deviation
FROM ticks
WINDOW nearby AS (
    PARTITION BY symbol, day ORDER BY timestamp ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
)
QUALIFY count(*) OVER nearby >= 5 AND abs(price - local_median) > local_median / 4

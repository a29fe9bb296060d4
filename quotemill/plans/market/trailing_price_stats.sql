-- uses: ticks
SELECT symbol, timestamp, price, count(*) OVER last_hour AS n_ticks,
       avg(price::DOUBLE) OVER last_hour AS mean_price,
       min(price) OVER last_hour AS min_price, max(price) OVER last_hour AS max_price
FROM ticks
WINDOW last_hour AS (PARTITION BY symbol ORDER BY epoch_us(timestamp) RANGE 3599999999 PRECEDING)

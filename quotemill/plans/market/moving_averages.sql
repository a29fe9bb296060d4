-- uses: daily_closes
WITH means AS (
    SELECT *, IF(count(*) OVER last_5 = 5, avg(close::DOUBLE) OVER last_5, NULL) AS mean_5,
           IF(count(*) OVER last_20 = 20, avg(close::DOUBLE) OVER last_20, NULL) AS mean_20,
           mean_20 + 2 * stddev_pop(close::DOUBLE) OVER last_20 AS upper_band,
           mean_20 - 2 * stddev_pop(close::DOUBLE) OVER last_20 AS lower_band
    FROM daily_closes
    WINDOW last_5 AS (PARTITION BY symbol ORDER BY day ROWS 4 PRECEDING),
           last_20 AS (PARTITION BY symbol ORDER BY day ROWS 19 PRECEDING)
)
SELECT *, CASE WHEN mean_5 > mean_20 AND lag(mean_5 <= mean_20) OVER by_day THEN 'up'
               WHEN mean_5 < mean_20 AND lag(mean_5 >= mean_20) OVER by_day THEN 'down'
          END AS signal
FROM means
WINDOW by_day AS (PARTITION BY symbol ORDER BY day)

-- uses: daily_closes
SELECT *, lag(day) OVER by_day AS prev_day,
       close::DOUBLE / lag(close) OVER by_day - 1 AS day_return,
       close::DOUBLE / first_value(close) OVER by_day - 1 AS total_return
FROM daily_closes
WINDOW by_day AS (PARTITION BY symbol ORDER BY day)

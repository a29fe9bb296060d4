-- uses: daily_closes
SELECT *, close::DOUBLE / lag(close) OVER (PARTITION BY symbol ORDER BY day) - 1 AS day_return
FROM daily_closes
QUALIFY day_return IS NOT NULL

-- uses: daily_closes
WITH RECURSIVE changes AS MATERIALIZED (
    SELECT symbol, day, row_number() OVER by_day - 1 AS n,
           close::DOUBLE - lag(close) OVER by_day AS change,
           greatest(change, 0) AS gain, greatest(-change, 0) AS loss
    FROM daily_closes
    WINDOW by_day AS (PARTITION BY symbol ORDER BY day)
),
smoothed AS (
    SELECT 14::BIGINT AS n, symbol, max(day) AS day, avg(gain) AS avg_gain, avg(loss) AS avg_loss
    FROM changes WHERE changes.n BETWEEN 1 AND 14 GROUP BY symbol HAVING count(*) = 14
    UNION ALL
    SELECT changes.n, changes.symbol, changes.day,
           (13 * avg_gain + gain) / 14, (13 * avg_loss + loss) / 14
    FROM smoothed JOIN changes ON changes.symbol = smoothed.symbol AND changes.n = smoothed.n + 1
)
SELECT symbol, day, avg_gain, avg_loss,
       IF(avg_gain + avg_loss = 0, 50, 100 * avg_gain / (avg_gain + avg_loss)) AS rsi
FROM smoothed

-- uses: ticks
WITH falls AS (
    SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY timestamp) AS peak_price,
           1 - price::DOUBLE / peak_price AS drawdown
    FROM ticks
),
troughs AS (
    SELECT symbol, drawdown, peak_price, timestamp AS trough_at, price AS trough_price FROM falls
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, timestamp) = 1
)
SELECT symbol, drawdown, min(timestamp) FILTER (price = peak_price) AS peak_at, peak_price,
       trough_at, trough_price,
       min(timestamp) FILTER (drawdown > 0 AND timestamp > trough_at AND price >= peak_price)
           AS recovered_at
FROM troughs JOIN ticks USING (symbol) GROUP BY ALL

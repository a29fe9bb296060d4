-- uses: quote_clean
WITH compared AS (
    SELECT *, max(high) OVER earlier AS earlier_high, min(low) OVER earlier AS earlier_low
    FROM quote_clean WHERE isfinite(high) AND isfinite(low) AND isfinite(open)
    WINDOW earlier AS (
        PARTITION BY symbol, timestamp::DATE ORDER BY epoch_us(timestamp)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT symbol, timestamp::DATE AS day, count(*) AS n_quotes,
       count(*) FILTER (high < low) AS n_inverted,
       count(*) FILTER (price > high OR price < low) AS n_outside,
       count(*) FILTER (high < earlier_high) AS n_high_fell,
       count(*) FILTER (low > earlier_low) AS n_low_rose, count(DISTINCT open) AS n_opens
FROM compared GROUP BY symbol, day
HAVING greatest(n_inverted, n_outside, n_high_fell, n_low_rose) > 0 OR n_opens > 1

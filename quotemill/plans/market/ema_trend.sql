-- uses: slot_closes
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY slot_start) AS n FROM slot_closes
),
smoothed AS (
    SELECT n, symbol, slot_start, close, close::DOUBLE AS ema_12, close::DOUBLE AS ema_26,
           0::DOUBLE AS signal_line
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT slot.n, slot.symbol, slot.slot_start, slot.close,
           ema_12 + 2 / 13 * (slot.close - ema_12) AS fast,
           ema_26 + 2 / 27 * (slot.close - ema_26) AS slow,
           signal_line + 2 / 10 * (fast - slow - signal_line)
    FROM smoothed JOIN numbered AS slot ON slot.symbol = smoothed.symbol AND slot.n = smoothed.n + 1
)
SELECT symbol, slot_start, close, ema_12, ema_26, ema_12 - ema_26 AS macd, signal_line FROM smoothed

-- uses: slot_closes
WITH grid AS (
    SELECT symbol,
           unnest(generate_series(min(slot_start), max(slot_start), INTERVAL 5 MINUTE)) AS slot
    FROM slot_closes GROUP BY symbol, day
)
SELECT grid.symbol, slot AS slot_start, close AS price, quoted_at, quoted_at < slot AS filled
FROM grid ASOF JOIN slot_closes ON grid.symbol = slot_closes.symbol AND slot >= slot_start

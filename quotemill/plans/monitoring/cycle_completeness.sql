-- uses: slot_closes
WITH spaced AS (
    SELECT *, lag(slot_start) OVER (PARTITION BY symbol, day ORDER BY slot_start) AS previous
    FROM slot_closes
)
SELECT symbol, day,
       (date_diff('minute', min(slot_start), max(slot_start)) // 5 + 1)::INT AS n_cycles,
       count(*) FILTER (n_polls >= 10)::INT AS n_full,
       count(*) FILTER (n_polls < 10)::INT AS n_short, n_cycles - n_full - n_short AS n_empty,
       coalesce(max(date_diff('minute', previous, slot_start)) // 5 - 1, 0)::INT AS longest_gap
FROM spaced GROUP BY symbol, day

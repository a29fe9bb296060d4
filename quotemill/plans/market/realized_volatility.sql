-- uses: slot_closes
WITH steps AS (
    SELECT *, ln(close::DOUBLE / lag(close) OVER (PARTITION BY symbol, day ORDER BY slot_start))
                  AS step
    FROM slot_closes
)
SELECT symbol, day, count(step)::INT AS n_steps, sqrt(sum(step * step)) AS volatility,
       ln(max(top)::DOUBLE / min(bottom)) AS log_range
FROM steps GROUP BY ALL

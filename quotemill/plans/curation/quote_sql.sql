-- uses: quote_history
SELECT symbol, max(day) AS last_day, list(bar_close ORDER BY day)[-1] AS last_close,
       list(bar_close ORDER BY day)[-2] AS prev_close, max(bar_high) AS top_price,
       min(bar_low) AS bottom_price, count(*) AS n_days, any_value(n_landed) AS n_landed
FROM quote_history
JOIN (SELECT symbol, count(*) AS n_landed FROM landed_quotes GROUP BY symbol) USING (symbol)
GROUP BY symbol

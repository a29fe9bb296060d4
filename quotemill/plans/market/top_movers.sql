-- uses: close_returns
SELECT day, IF(day_return > 0, 'gainer', 'loser') AS side,
       row_number() OVER (PARTITION BY day, side ORDER BY -abs(day_return), symbol)::INT AS rank,
       symbol, close, day_return
FROM close_returns WHERE day_return <> 0
QUALIFY rank <= 10

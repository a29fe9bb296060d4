-- uses: split_adjusted_closes
WITH RECURSIVE days AS (
    SELECT symbol, day, adjusted_close AS price, row_number() OVER by_day AS n,
           price / first(price) OVER by_day AS hold_equity,
           n >= 20 AND avg(price) OVER (by_day ROWS 4 PRECEDING)
               > 1.000000001 * avg(price) OVER (by_day ROWS 19 PRECEDING) AS signal
    FROM split_adjusted_closes
    WINDOW by_day AS (PARTITION BY symbol ORDER BY day)
),
account AS (
    SELECT symbol, n, signal, NULL::TEXT AS action, 1::DOUBLE AS cash, 0::DOUBLE AS shares
    FROM days WHERE n = 1
    UNION ALL
    SELECT today.symbol, today.n, today.signal,
           CASE WHEN account.signal AND cash > 0 THEN 'buy'
                WHEN NOT account.signal AND shares > 0 THEN 'sell' END AS trade,
           CASE trade WHEN 'buy' THEN 0 WHEN 'sell' THEN shares * price * 0.999 ELSE cash END,
           CASE trade WHEN 'buy' THEN cash * 0.999 / price WHEN 'sell' THEN 0 ELSE shares END
    FROM account JOIN days AS today ON today.symbol = account.symbol AND today.n = account.n + 1
)
SELECT symbol, day, action, shares > 0 AS holding, cash + shares * price AS equity, hold_equity
FROM account JOIN days USING (symbol, n)

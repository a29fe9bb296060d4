-- uses: close_returns
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_days,
       corr(a.day_return, b.day_return) AS correlation
FROM close_returns AS a JOIN close_returns AS b ON a.day = b.day AND a.symbol < b.symbol
GROUP BY ALL
HAVING n_days >= 30 AND correlation >= 0.8
    AND min(a.day_return) < max(a.day_return) AND min(b.day_return) < max(b.day_return)

-- uses: close_returns
SELECT symbol, count(*) AS n_days,
       IF(count(DISTINCT market) > 1, regr_slope(day_return, market), NULL) AS beta,
       avg(day_return) - beta * avg(market) AS alpha,
       IF(beta IS NOT NULL AND count(DISTINCT day_return) > 1, corr(day_return, market) ^ 2, NULL)
           AS r_squared
FROM (SELECT *, avg(day_return) OVER (PARTITION BY day) AS market FROM close_returns)
GROUP BY symbol HAVING n_days >= 20

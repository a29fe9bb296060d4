-- uses: close_returns
SELECT day, count(*) FILTER (day_return > 0) AS n_up, count(*) FILTER (day_return < 0) AS n_down,
       count(*) FILTER (day_return = 0) AS n_flat, avg(day_return) AS mean_return,
       100 * product(1 + mean_return) OVER (ORDER BY day) AS index_level
FROM close_returns GROUP BY day

-- uses: daily_closes
WITH compared AS (
    SELECT *, lag(close::DOUBLE, 2) OVER by_day AS earlier, lag(close::DOUBLE) OVER by_day AS previous,
           lead(close::DOUBLE) OVER by_day AS next_close, previous / close AS overnight,
           coalesce(earlier, previous) / coalesce(next_close, close) AS wider,
           greatest(previous / close, close / previous) AS factor,
           day - lag(day) OVER by_day AS days_apart
    FROM daily_closes
    WINDOW by_day AS (PARTITION BY symbol ORDER BY day)
),
matched AS (
    SELECT *, IF(overnight >= 1, nearest, 1 / nearest) AS ratio
    FROM (SELECT *, unnest([round(factor), 4 / 3, 3 / 2, 5 / 3, 5 / 2]) AS nearest FROM compared)
    QUALIFY row_number() OVER (PARTITION BY symbol, day ORDER BY abs(factor / nearest - 1), nearest) = 1
),
detected AS (
    SELECT *, IF(nearest = round(nearest), 0.08, 0.04) AS tolerance,
           IF(days_apart <= 31 AND ratio <> 1 AND abs(overnight / ratio - 1) <= tolerance
              AND abs(wider / ratio - 1) <= tolerance, ratio, NULL) AS split_ratio
    FROM matched
)
SELECT symbol, day, close,
       IF(split_ratio IS NULL, NULL, earlier IS NOT NULL AND next_close IS NOT NULL) AS confirmed,
       split_ratio, close / coalesce(product(split_ratio) OVER later, 1) AS adjusted_close
FROM detected
WINDOW later AS (PARTITION BY symbol ORDER BY day ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)

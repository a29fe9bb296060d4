-- uses: quote_clean
SELECT grain, symbol,
       CASE grain WHEN '5min' THEN time_bucket(INTERVAL 5 MINUTE, timestamp)
                  ELSE date_trunc(grain, timestamp) END AS period_start,
       first(price ORDER BY timestamp, price) AS bar_open, max(price) AS bar_high,
       min(price) AS bar_low, last(price ORDER BY timestamp, price) AS bar_close,
       count(*) AS n_quotes
FROM (SELECT *, unnest(['5min', 'hour', 'day', 'week', 'month']) AS grain FROM quote_clean)
GROUP BY ALL

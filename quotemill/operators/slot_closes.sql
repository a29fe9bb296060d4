-- uses: valid_quotes
SELECT symbol, day, time_bucket(INTERVAL 5 MINUTE, timestamp) AS slot_start,
       last(price ORDER BY timestamp, price) AS close, max(timestamp) AS quoted_at,
       max(price) AS top, min(price) AS bottom, count(DISTINCT timestamp) AS n_polls
FROM valid_quotes GROUP BY ALL

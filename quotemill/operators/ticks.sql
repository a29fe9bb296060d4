-- uses: valid_quotes
SELECT symbol, day, timestamp, max(price) AS price FROM valid_quotes GROUP BY ALL

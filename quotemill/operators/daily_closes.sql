-- uses: valid_quotes
SELECT symbol, day, last(price ORDER BY timestamp, price) AS close FROM valid_quotes GROUP BY ALL

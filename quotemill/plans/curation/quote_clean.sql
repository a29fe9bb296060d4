-- uses: valid_quotes
SELECT DISTINCT symbol, price, high, low, open, timestamp FROM valid_quotes

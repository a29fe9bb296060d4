-- uses: row_copies
SELECT symbol, price, high, low, open, timestamp
FROM (SELECT *, unnest(range(greatest(landed, served))) FROM row_copies)

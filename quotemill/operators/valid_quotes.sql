-- uses: typed_landed
SELECT symbol, price, high, low, open, timestamp, timestamp::DATE AS day
FROM typed_landed
WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(price) AND price > 0

-- uses: typed_landed
SELECT symbol, price::DOUBLE AS price, high::DOUBLE AS high, low::DOUBLE AS low,
       open::DOUBLE AS open, timestamp
FROM typed_landed

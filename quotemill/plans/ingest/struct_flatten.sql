-- uses: land_quotes
SELECT * FROM land_quotes

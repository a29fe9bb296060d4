SELECT * FROM landed_quotes

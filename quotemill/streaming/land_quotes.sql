-- uses: parsed_messages
SELECT symbol, price, high, low, open, time_text AS timestamp FROM parsed_messages

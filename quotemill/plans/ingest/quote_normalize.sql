-- uses: checked_responses
SELECT request_id, symbol, price, high, low, open FROM checked_responses WHERE good

-- uses: checked_responses
SELECT request_id, symbol, masked_failure AS error FROM checked_responses WHERE failure IS NOT NULL

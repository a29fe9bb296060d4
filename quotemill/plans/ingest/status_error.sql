SELECT request_id, symbol, status, 'Invalid API response' AS error
FROM api_responses WHERE failure IS NULL AND status IS DISTINCT FROM 200

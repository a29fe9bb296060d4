-- uses: checked_responses
WITH latest AS (
    SELECT * FROM checked_responses
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, request_id DESC) = 1
)
SELECT symbol,
       CASE WHEN request_id IS NULL THEN 404 WHEN failure IS NULL THEN status END AS status,
       IF(failure IS NULL, body, NULL) AS body, masked_failure AS failure, fetched_at
FROM (SELECT DISTINCT symbol FROM watchlist WHERE symbol IS NOT NULL)
LEFT JOIN latest USING (symbol)

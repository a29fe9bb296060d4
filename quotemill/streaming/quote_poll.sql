-- uses: checked_responses
WITH requests AS (
    SELECT symbol, unnest(range(1, 11))::INT AS round_no
    FROM (SELECT DISTINCT symbol FROM watchlist WHERE symbol IS NOT NULL)
),
recordings AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at, request_id) AS number,
           count(*) OVER (PARTITION BY symbol) AS n_recordings
    FROM checked_responses
)
SELECT requests.symbol, round_no, 5 * (round_no - 1) AS due_s, request_id,
       IF(good, 'quote', 'error') AS kind, price
FROM requests LEFT JOIN recordings
    ON requests.symbol = recordings.symbol AND number = (round_no - 1) % n_recordings + 1

-- uses: checked_responses
WITH numbered AS (
    SELECT *, count(*) FILTER (good) OVER in_order AS goods_so_far,
           lead(fetched_at) OVER in_order AS next_at
    FROM checked_responses WHERE symbol IS NOT NULL
    WINDOW in_order AS (PARTITION BY symbol ORDER BY fetched_at, request_id)
)
SELECT first(request_id ORDER BY fetched_at, request_id) AS first_request_id, symbol,
       min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_failures,
       last(next_at ORDER BY fetched_at, request_id) AS recovered_at
FROM numbered WHERE NOT good
GROUP BY symbol, goods_so_far HAVING n_failures >= 3

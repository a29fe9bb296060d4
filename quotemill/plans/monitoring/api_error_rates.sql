-- uses: checked_responses
SELECT date_trunc('hour', fetched_at) AS hour_start,
       CASE WHEN failure IS NOT NULL THEN 'transport' WHEN status IS NULL THEN 'no_status'
            WHEN status <> 200 THEN 'http_' || status
            WHEN good THEN 'ok' ELSE 'bad_body' END AS outcome,
       count(*) AS n_requests, count(DISTINCT symbol) AS n_symbols,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS share
FROM checked_responses GROUP BY hour_start, outcome

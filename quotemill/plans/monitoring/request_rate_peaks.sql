WITH loads AS (
    SELECT make_timestamp(epoch_us(fetched_at)) AS time, status,
           count(*) OVER (ORDER BY epoch_us(fetched_at) RANGE 59999999 PRECEDING) AS n_recent
    FROM api_responses
)
SELECT date_trunc('hour', time) AS hour_start, count(*) AS n_requests,
       count(*) FILTER (status = 429) AS n_throttled, max(n_recent) AS peak_load,
       first(time ORDER BY n_recent DESC, time) AS peak_at
FROM loads GROUP BY ALL

-- uses: parsed_messages
SELECT time_bucket(INTERVAL 5 MINUTE, msg_time) - to_minutes(back) AS window_start,
       count(*) AS n_messages, count(*) FILTER (is_error) AS n_errors,
       n_errors / n_messages AS error_share,
       n_errors >= 3 AND 4 * n_errors >= n_messages AS incident
FROM (SELECT msg_time, is_error, unnest([0, 5, 10]) AS back FROM parsed_messages)
GROUP BY window_start

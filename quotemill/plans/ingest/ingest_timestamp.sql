-- uses: checked_responses
SELECT request_id, fetched_at,
       IF(good, strftime(fetched_at, '%Y-%m-%d %H:%M:%S'), NULL) AS timestamp
FROM checked_responses

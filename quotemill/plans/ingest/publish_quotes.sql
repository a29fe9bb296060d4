-- uses: checked_responses
SELECT symbol AS msg_key, symbol, price, high, low, open,
       IF(good, strftime(fetched_at, '%Y-%m-%d %H:%M:%S'), NULL) AS timestamp,
       IF(good, NULL, coalesce(masked_failure, 'Invalid API response')) AS error,
       IF(good, 6, 2) AS n_keys
FROM checked_responses

-- uses: checked_responses, parsed_messages
SELECT request_id, fetched.symbol, count(msg_time) AS n_matches, min(msg_time) AS first_sent,
       CASE WHEN n_matches > 0 THEN 'delivered'
            WHEN (SELECT max(msg_time) FROM parsed_messages) >= fetched_at + INTERVAL 60 SECOND
            THEN 'lost' ELSE 'pending' END AS state
FROM checked_responses AS fetched
LEFT JOIN parsed_messages AS sent
    ON sent.symbol = fetched.symbol
    AND sent.price = coalesce(try_cast(fetched.price AS FLOAT), 'Infinity')
    AND msg_time BETWEEN fetched_at AND fetched_at + INTERVAL 60 SECOND
WHERE fetched.symbol IS NOT NULL AND isfinite(fetched.price) AND fetched.price > 0
GROUP BY request_id, fetched.symbol, fetched_at

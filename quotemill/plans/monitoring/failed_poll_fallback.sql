-- uses: checked_responses
SELECT failed.request_id, failed.symbol, failed.fetched_at, known.request_id AS fallback_id,
       known.price, (epoch_us(failed.fetched_at) - epoch_us(known.fetched_at)) / 1e6 AS age_s
FROM checked_responses AS failed
LEFT JOIN (SELECT * FROM checked_responses WHERE isfinite(price) AND price > 0) AS known
    ON known.symbol = failed.symbol AND known.fetched_at <= failed.fetched_at
WHERE NOT failed.good
QUALIFY 1 = row_number() OVER (
    PARTITION BY failed.request_id ORDER BY known.fetched_at DESC, known.request_id DESC
)

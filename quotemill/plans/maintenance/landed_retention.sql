-- uses: typed_landed, valid_quotes
SELECT * EXCLUDE (time_text) FROM typed_landed
WHERE timestamp IS NULL OR timestamp >= TIMESTAMP '2024-12-23'
UNION ALL
SELECT * EXCLUDE (day) FROM valid_quotes WHERE timestamp < TIMESTAMP '2024-12-23'
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol, time_bucket(INTERVAL 5 MINUTE, timestamp)
    ORDER BY timestamp DESC, price DESC, high DESC NULLS LAST, low DESC NULLS LAST,
             open DESC NULLS LAST
)

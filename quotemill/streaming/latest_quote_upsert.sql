-- uses: valid_quotes, parsed_messages
SELECT * FROM (
    SELECT symbol, price, high, low, open, timestamp, 'landed' AS source FROM valid_quotes
    UNION ALL
    SELECT symbol, price, high, low, open, timestamp, 'topic' FROM parsed_messages WHERE is_valid
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol
    ORDER BY timestamp DESC, price DESC, high DESC NULLS LAST, low DESC NULLS LAST,
             open DESC NULLS LAST, source
)

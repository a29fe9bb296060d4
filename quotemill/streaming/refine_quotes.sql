-- uses: parsed_messages
SELECT *, timestamp::DATE AS day, price::DOUBLE - open AS change,
       100 * change / nullif(open, 0) AS change_pct, high::DOUBLE - low AS day_range
FROM (SELECT DISTINCT symbol, price, high, low, open, timestamp FROM parsed_messages WHERE is_valid)

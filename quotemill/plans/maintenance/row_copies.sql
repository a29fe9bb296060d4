-- Every distinct row, in served form, with how often it is landed and how often served.
-- uses: serving_table
SELECT symbol, price, high, low, open, timestamp,
       count(*) FILTER (is_landed) AS landed, count(*) FILTER (NOT is_landed) AS served
FROM (
    SELECT *, true AS is_landed FROM serving_table
    UNION ALL
    SELECT * REPLACE (make_timestamp(epoch_us(timestamp)) AS timestamp), false FROM served_quotes
)
GROUP BY ALL

-- uses: serving_table
SELECT * REPLACE (make_timestamp(epoch_us(timestamp)) AS timestamp) FROM served_quotes
UNION ALL
SELECT * FROM serving_table

-- uses: typed_landed
WITH classified AS (
    SELECT symbol,
           CASE WHEN coalesce(price, high, low, open) IS NULL AND time_text IS NULL THEN 'blank'
                WHEN symbol IS NULL THEN 'no_symbol'
                WHEN timestamp IS NULL THEN 'bad_time'
                WHEN (isfinite(price) AND price > 0) IS NOT TRUE THEN 'bad_price'
                WHEN row_number() OVER (PARTITION BY symbol, price, high, low, open, timestamp) > 1
                THEN 'repeat' ELSE 'clean' END AS class
    FROM typed_landed
)
SELECT symbol, count(*) AS n_rows, count(*) FILTER (class = 'blank') AS n_blank,
       count(*) FILTER (class = 'no_symbol') AS n_no_symbol,
       count(*) FILTER (class = 'bad_time') AS n_bad_time,
       count(*) FILTER (class = 'bad_price') AS n_bad_price,
       count(*) FILTER (class = 'repeat') AS n_repeats, count(*) FILTER (class = 'clean') AS n_clean
FROM classified GROUP BY symbol

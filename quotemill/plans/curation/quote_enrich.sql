-- uses: typed_landed
SELECT * EXCLUDE (time_text), timestamp::DATE AS day, price::DOUBLE - open AS change,
       100 * change / nullif(open, 0) AS change_pct, high::DOUBLE - low AS day_range
FROM typed_landed

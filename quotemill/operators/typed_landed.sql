-- Every landed row with its time read as a UTC instant.
SELECT symbol, price, high, low, open, timestamp AS time_text,
       CASE WHEN regexp_full_match(time_text,
                ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)? *')
            THEN IF(regexp_matches(time_text, '[+-]\d\d:\d\d'),
                    try_cast(trim(time_text) AS TIMESTAMPTZ) AT TIME ZONE 'UTC',
                    try_cast(trim(time_text) AS TIMESTAMP))
       END AS timestamp
FROM landed_quotes

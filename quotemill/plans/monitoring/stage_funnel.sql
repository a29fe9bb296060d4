-- uses: checked_responses, parsed_messages, valid_quotes
WITH polls AS (
    SELECT symbol, date_trunc('second', time) AS second, list(stage) AS stages
    FROM (
        SELECT 1 AS stage, symbol, price, fetched_at AS time FROM checked_responses
        UNION ALL SELECT 2, symbol, price, timestamp FROM parsed_messages
        UNION ALL SELECT 3, symbol, price, timestamp FROM valid_quotes
        UNION ALL SELECT 4, symbol, price, make_timestamp(epoch_us(timestamp)) FROM served_quotes
    )
    WHERE symbol IS NOT NULL AND time IS NOT NULL AND isfinite(price) AND price > 0
    GROUP BY ALL
)
SELECT second::DATE AS day,
       count(*) FILTER (1 IN stages) AS n_fetched, count(*) FILTER (2 IN stages) AS n_published,
       count(*) FILTER (3 IN stages) AS n_landed, count(*) FILTER (4 IN stages) AS n_served,
       count(*) FILTER (1 IN stages AND 2 NOT IN stages) AS n_not_published,
       count(*) FILTER (2 IN stages AND 3 NOT IN stages) AS n_not_landed,
       count(*) FILTER (3 IN stages AND 4 NOT IN stages) AS n_not_served
FROM polls GROUP BY day

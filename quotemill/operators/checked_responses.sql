-- Every response with `good` and, if that is true, the four numbers of its body.
WITH members AS (
    SELECT request_id, key, type, value ->> '$' AS text
    FROM api_responses, json_each(IF(try(json_type(body)) = 'OBJECT', body, '{}'))
    QUALIFY id = max(id) OVER (PARTITION BY request_id, key)
),
complete AS (
    SELECT request_id, map(list(key), list(try_cast(text AS DOUBLE))) AS numbers
    FROM members
    WHERE key IN ('c', 'h', 'l', 'o') AND type IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
    GROUP BY request_id HAVING count(*) = 4
)
SELECT request_id, symbol, status, body, failure,
       make_timestamp(epoch_us(fetched_at)) AS fetched_at,
       failure IS NULL AND status IS NOT DISTINCT FROM 200 AND numbers IS NOT NULL AS good,
       IF(good, numbers['c'], NULL) AS price, IF(good, numbers['h'], NULL) AS high,
       IF(good, numbers['l'], NULL) AS low, IF(good, numbers['o'], NULL) AS open,
       regexp_replace(failure, 'token=[A-Za-z0-9_-]+', 'token=***', 'g') AS masked_failure
FROM api_responses LEFT JOIN complete USING (request_id)

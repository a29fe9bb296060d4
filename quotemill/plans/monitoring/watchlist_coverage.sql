-- uses: valid_quotes
WITH mentions AS (
    SELECT translate(trim(symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS ticker, timestamp
    FROM (SELECT symbol, timestamp FROM valid_quotes UNION ALL SELECT symbol, NULL FROM watchlist)
)
SELECT ticker, count(*) - count(timestamp) AS n_entries, count(timestamp) AS n_quotes,
       max(timestamp) AS last_time,
       CASE WHEN n_entries = 0 THEN 'unlisted' WHEN n_quotes = 0 THEN 'never'
            WHEN last_time + INTERVAL 24 HOUR < max(last_time) OVER () THEN 'stale'
            ELSE 'fresh' END AS state
FROM mentions WHERE ticker <> '' GROUP BY ticker

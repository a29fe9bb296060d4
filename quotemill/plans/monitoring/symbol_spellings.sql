-- uses: valid_quotes
WITH spellings AS (
    SELECT symbol, count(*) AS n_quotes, max(timestamp) AS last_time,
           [IF(c BETWEEN '！' AND '～', chr(unicode(c) - 65248), c) FOR c IN split(symbol, '')]
               AS narrow,
           trim(array_to_string([IF(c BETWEEN 'a' AND 'z', upper(c), c) FOR c IN narrow], ''), ' ')
               AS ticker
    FROM valid_quotes GROUP BY symbol
)
SELECT wrong.symbol, wrong.ticker, wrong.n_quotes, coalesce(correct.n_quotes, 0) AS n_correct,
       wrong.last_time
FROM spellings AS wrong LEFT JOIN spellings AS correct ON correct.symbol = wrong.ticker
WHERE wrong.symbol <> wrong.ticker

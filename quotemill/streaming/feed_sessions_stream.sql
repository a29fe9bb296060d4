-- uses: parsed_messages
WITH marked AS (
    SELECT symbol, msg_time,
           msg_time - lag(msg_time) OVER (PARTITION BY symbol ORDER BY msg_time) AS pause
    FROM parsed_messages WHERE is_valid
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTE)
                  OVER (PARTITION BY symbol ORDER BY msg_time) AS session_no
    FROM marked
)
SELECT symbol, min(msg_time) AS session_start, max(msg_time) AS silent_since, count(*) AS n_quotes
FROM numbered GROUP BY symbol, session_no
HAVING silent_since + INTERVAL 10 MINUTE < (SELECT max(msg_time) FROM marked)

-- uses: checked_responses
SELECT split_part(failure, chr(10), 1).regexp_replace('\?[^ "]*', '?', 'g')
           .regexp_replace('[0-9]+', '#', 'g') AS signature,
       count(*) AS n_failures, count(DISTINCT symbol) AS n_symbols,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, min(request_id) AS example_id
FROM checked_responses WHERE failure IS NOT NULL GROUP BY ALL

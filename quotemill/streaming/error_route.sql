-- uses: parsed_messages
SELECT topic, msg_partition, msg_offset,
       CASE WHEN is_error THEN 'error' WHEN well_formed THEN 'quote' ELSE 'malformed' END AS route,
       symbol, error
FROM parsed_messages

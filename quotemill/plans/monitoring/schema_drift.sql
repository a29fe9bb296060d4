-- uses: decoded_messages, json_parse_dynamic
SELECT path[3:] AS field, kind, count(*) AS n_messages,
       count(*) / (SELECT count(*) FROM decoded_messages WHERE document_type = 'OBJECT') AS share,
       min(msg_time) AS first_seen, max(msg_time) AS last_seen,
       field IN ('symbol', 'timestamp', 'error') AND kind IN ('string', 'null')
           OR field IN ('price', 'high', 'low', 'open') AND kind IN ('number', 'null') AS expected
FROM json_parse_dynamic JOIN decoded_messages USING (topic, msg_partition, msg_offset)
WHERE path <> '$' GROUP BY field, kind

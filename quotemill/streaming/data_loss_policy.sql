-- uses: decoded_messages
SELECT topic, msg_partition, msg_offset + 1 AS first_missing,
       lead(msg_offset) OVER in_order - 1 AS last_missing,
       last_missing - first_missing + 1 AS n_missing,
       msg_time AS time_before, lead(msg_time) OVER in_order AS time_after
FROM decoded_messages
WINDOW in_order AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY n_missing > 0

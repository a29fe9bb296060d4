WITH heads AS (
    SELECT *, (
        SELECT max(msg_offset) + 1 FROM topic_messages AS sent
        WHERE sent.topic = commits.topic AND sent.msg_partition = commits.msg_partition
            AND msg_time <= committed_at
    ) AS head_offset
    FROM stream_progress AS commits
)
SELECT batch_id, topic, msg_partition, head_offset,
       IF(head_offset IS NULL, NULL, greatest(head_offset - end_offset, 0)) AS lag,
       end_offset - lag(end_offset)
           OVER (PARTITION BY topic, msg_partition ORDER BY committed_at, batch_id) AS advance,
       coalesce(advance < 0, false) AS rewound
FROM heads

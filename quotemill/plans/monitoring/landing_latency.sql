WITH latencies AS (
    SELECT topic, date_trunc('hour', make_timestamp(epoch_us(msg_time))) AS hour_start, (
        SELECT epoch_us(min(committed_at)) FROM stream_progress AS commits
        WHERE commits.topic = sent.topic AND commits.msg_partition = sent.msg_partition
            AND end_offset > msg_offset
    ) - epoch_us(msg_time) AS latency
    FROM topic_messages AS sent
),
hours AS (
    SELECT topic, hour_start, count(*) AS n_messages, count(latency) AS n,
           list(latency / 1e6 ORDER BY latency) FILTER (latency IS NOT NULL) AS ranked
    FROM latencies GROUP BY ALL
)
SELECT topic, hour_start, n_messages, n_messages - n AS n_pending,
       ranked[ceil(50 * n / 100)::BIGINT] AS p50_s, ranked[ceil(95 * n / 100)::BIGINT] AS p95_s,
       ranked[n] AS max_s
FROM hours

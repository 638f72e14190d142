WITH messages AS (
    SELECT msg_partition, msg_offset, msg_key, count(*) AS copies,
        lead(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - msg_offset - 1
            AS hole
    FROM topic_messages
    GROUP BY msg_partition, msg_offset, msg_key
), top_keys AS (
    SELECT DISTINCT ON (msg_partition) msg_partition, msg_key AS top_key, count(*) AS uses
    FROM messages
    WHERE msg_key IS NOT NULL
    GROUP BY msg_partition, msg_key
    ORDER BY uses DESC, msg_key
)
SELECT msg_partition, count(*) AS messages, sum(copies - 1)::BIGINT AS redelivered,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (hole > 0) AS gaps, coalesce(sum(hole), 0)::BIGINT AS missing_offsets,
    top_key, coalesce(uses, 0) AS top_key_messages
FROM messages LEFT JOIN top_keys USING (msg_partition)
GROUP BY ALL

SELECT msg_partition, msg_offset, make_timestamp(epoch_us(msg_time)) AS msg_time, msg_key,
    msg_value,
    count(DISTINCT (msg_partition, msg_offset)) OVER same AS sends,
    count(*) OVER same AS copies,
    make_timestamp(epoch_us(max(m.msg_time) OVER same)) AS last_msg_time
FROM topic_messages m
WHERE msg_value IS NOT NULL
WINDOW same AS (PARTITION BY msg_value)
QUALIFY row_number() OVER (same ORDER BY m.msg_time, msg_partition, msg_offset) = 1

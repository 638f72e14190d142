SELECT msg_partition, msg_offset, event_time, job_id, custom_track, bid, campaign_id, group_id,
    publisher_id, source, coalesce(msg_key = job_id::VARCHAR, false) AS key_matches
FROM decoded_messages

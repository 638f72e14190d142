SELECT msg_partition, msg_offset, event_time, job_id, custom_track, bid, campaign_id, group_id,
    publisher_id, source
FROM decoded_messages
WHERE job_id IS NOT NULL AND event_time <= (FROM load_mark)

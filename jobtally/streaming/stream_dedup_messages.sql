SELECT DISTINCT msg_value, event_time, job_id, custom_track, bid, campaign_id, group_id,
    publisher_id
FROM message_events

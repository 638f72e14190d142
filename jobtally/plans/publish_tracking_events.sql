SELECT job_id::VARCHAR AS msg_key, ts, job_id, custom_track, coalesce(bid, 0)::DOUBLE AS bid,
    campaign_id, group_id, publisher_id, 'cassandra' AS source
FROM tracking
WHERE job_id IS NOT NULL AND loose_time(ts) > TIMESTAMP '1998-01-01'

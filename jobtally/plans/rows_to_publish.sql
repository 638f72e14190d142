SELECT ts, job_id, custom_track, coalesce(bid, 0)::DOUBLE AS bid,
    publisher_id, campaign_id, group_id
FROM tracking
WHERE job_id IS NOT NULL AND loose_time(ts) > TIMESTAMP '1998-01-01'

SELECT job_id::VARCHAR AS msg_key, strftime(loose_time(t.ts), '%Y-%m-%d %H:%M:%S.%g') AS ts,
    job_id, custom_track, coalesce(bid, 0)::DOUBLE AS bid, campaign_id, group_id, publisher_id,
    'cassandra' AS source
FROM tracking t
WHERE job_id IS NOT NULL AND loose_time(t.ts) > TIMESTAMP '1998-01-01'

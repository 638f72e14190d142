SELECT c.create_time AS click_key, v.create_time AS conversion_key, uid, job_id,
    coalesce(c.publisher_id, 0) AS publisher_id,
    epoch_ms(v.event_time) - epoch_ms(c.event_time) AS lag_ms
FROM valid_events c JOIN valid_events v USING (uid, job_id)
WHERE uid <> '' AND c.custom_track = 'click' AND v.custom_track = 'conversion'
    AND v.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 1 HOUR

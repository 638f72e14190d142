WITH clicks AS (
    SELECT uid, job_id, event_time, create_time, coalesce(publisher_id, 0) AS publisher_id
    FROM valid_events
    WHERE custom_track = 'click' AND uid <> ''
)
SELECT DISTINCT ON (v.create_time) v.create_time AS conversion_key, v.job_id,
    v.event_time AS converted_at, c.create_time AS click_key, c.publisher_id,
    epoch_ms(v.event_time) - epoch_ms(c.event_time) AS lag_ms
FROM valid_events v LEFT JOIN clicks c
    ON c.uid = v.uid AND c.job_id = v.job_id
    AND c.event_time BETWEEN v.event_time - INTERVAL 7 DAY AND v.event_time
WHERE v.custom_track = 'conversion'
ORDER BY c.event_time DESC, c.create_time DESC

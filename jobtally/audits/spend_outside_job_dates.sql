SELECT job_id, coalesce(publisher_id, 0) AS publisher_id,
    CASE WHEN event_time < loose_time(start_date) THEN 'before_start' ELSE 'after_end' END
        AS timing,
    count(*) AS clicks, sum(price) AS spend, min(event_time) AS first_ts,
    max(event_time) AS last_ts
FROM valid_events JOIN jobs ON jobs.id = job_id
WHERE custom_track = 'click'
    AND (event_time < loose_time(start_date) OR event_time > loose_time(end_date))
GROUP BY ALL

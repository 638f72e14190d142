WITH per_job AS (
    SELECT job_id, count(*) AS clicks, max(event_time) AS last_click
    FROM valid_events WHERE custom_track = 'click' GROUP BY ALL
), timed AS (
    SELECT *, (SELECT max(last_click) FROM per_job) AS now FROM jobs
)
SELECT id AS job_id, title, coalesce(clicks, 0) AS clicks, last_click
FROM timed LEFT JOIN per_job ON job_id = id
WHERE now IS NOT NULL AND is_active = '1'
    AND (loose_time(start_date) > now) IS NOT TRUE
    AND (loose_time(end_date) < now) IS NOT TRUE
    AND (last_click > now - INTERVAL 7 DAY) IS NOT TRUE

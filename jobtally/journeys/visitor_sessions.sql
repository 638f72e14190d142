WITH paused AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY uid ORDER BY event_time, create_time)
        > INTERVAL 30 MINUTE AS after_pause
    FROM valid_events
    WHERE uid <> ''
), numbered AS (
    SELECT *, 1 + count(*) FILTER (after_pause)
        OVER (PARTITION BY uid ORDER BY event_time, create_time)::INT AS session_no
    FROM paused
)
SELECT uid, session_no, min(event_time) AS started, max(event_time) AS ended, count(*) AS events,
    count(*) FILTER (custom_track = 'click') AS clicks,
    count(*) FILTER (custom_track = 'conversion') AS conversions,
    count(DISTINCT job_id) AS jobs,
    coalesce(sum(price) FILTER (custom_track = 'click'), 0) AS spend,
    first(coalesce(publisher_id, 0) ORDER BY event_time, create_time) AS entry_publisher_id
FROM numbered
GROUP BY ALL

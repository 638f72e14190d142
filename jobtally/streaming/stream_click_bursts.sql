WITH paused AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY uid ORDER BY event_time)
        > INTERVAL 10 SECOND AS after_pause
    FROM valid_events
    WHERE uid <> '' AND custom_track = 'click'
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY uid ORDER BY event_time) AS run_no
    FROM paused
)
SELECT uid, min(event_time) AS started, max(event_time) AS ended, count(*) AS clicks,
    sum(price) AS spend
FROM numbered
GROUP BY uid, run_no
HAVING count(*) >= 10

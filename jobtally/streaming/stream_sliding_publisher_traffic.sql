WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM message_events
    WHERE custom_track IN ('click', 'conversion')
)
SELECT coalesce(publisher_id, 0) AS publisher_id, window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) FILTER (custom_track = 'click') AS clicks,
    count(*) FILTER (custom_track = 'conversion') AS conversions,
    coalesce(sum(price) FILTER (custom_track = 'click'), 0) AS spend
FROM windowed
GROUP BY ALL

WITH marked AS (
    SELECT *, max(event_time) OVER (
        ORDER BY date_trunc('minute', msg_time)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ) AS mark
    FROM message_events
)
SELECT event_time::DATE AS event_day, count(*) AS events,
    count(*) FILTER (event_time <= mark) AS lost,
    count(*) FILTER (event_time = mark) AS lost_tied,
    count(*) FILTER (event_time <= mark AND event_time > mark - INTERVAL 1 HOUR)
        AS lost_within_hour,
    coalesce(sum(price) FILTER (event_time <= mark AND custom_track = 'click'), 0) AS lost_spend
FROM marked
GROUP BY ALL

SELECT job_id, date_trunc('hour', event_time) AS window_start,
    date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
    count(*) FILTER (custom_track = 'click') AS clicks,
    count(*) FILTER (custom_track = 'conversion') AS conversions,
    count(*) FILTER (custom_track = 'qualified') AS qualified,
    count(*) FILTER (custom_track = 'unqualified') AS unqualified,
    coalesce(sum(price) FILTER (custom_track = 'click'), 0) AS spend,
    max(event_time) AS last_event
FROM message_events
WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
GROUP BY ALL

SELECT metric_key(event_time),
    avg(price) FILTER (custom_track = 'click') AS bid_set,
    nullif(count(*) FILTER (custom_track = 'click'), 0) AS clicks,
    sum(price) FILTER (custom_track = 'click') AS spend_hour,
    nullif(count(*) FILTER (custom_track = 'conversion'), 0) AS conversions,
    nullif(count(*) FILTER (custom_track = 'qualified'), 0) AS qualified,
    nullif(count(*) FILTER (custom_track = 'unqualified'), 0) AS unqualified
FROM valid_events
WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
GROUP BY ALL

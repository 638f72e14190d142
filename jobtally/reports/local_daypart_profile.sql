SELECT CASE md WHEN 'true' THEN 'mobile' WHEN 'false' THEN 'desktop' ELSE 'unknown' END AS device,
    isodow(event_time - to_minutes(tz))::INT AS local_weekday,
    hour(event_time - to_minutes(tz))::INT AS local_hour,
    count(*) FILTER (custom_track = 'click') AS clicks,
    count(*) FILTER (custom_track = 'conversion') AS conversions,
    coalesce(sum(price) FILTER (custom_track = 'click'), 0) AS spend,
    conversions / nullif(clicks, 0) AS conversion_rate
FROM valid_events
WHERE custom_track IN ('click', 'conversion') AND tz BETWEEN -840 AND 720
GROUP BY 1, 2, 3

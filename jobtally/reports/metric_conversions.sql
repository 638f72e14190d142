SELECT metric_key(event_time), count(*) AS conversions
FROM valid_events
WHERE custom_track = 'conversion'
GROUP BY ALL

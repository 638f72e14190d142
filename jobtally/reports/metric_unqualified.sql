SELECT metric_key(event_time), count(*) AS unqualified
FROM valid_events
WHERE custom_track = 'unqualified'
GROUP BY ALL

SELECT metric_key(event_time), count(*) AS qualified
FROM valid_events
WHERE custom_track = 'qualified'
GROUP BY ALL

SELECT grain(event_time), measures(custom_track)
FROM valid_events
WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
GROUP BY ALL

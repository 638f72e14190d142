SELECT grain(event_time), 0::BIGINT AS company_id, measures(custom_track),
    'Cassandra' AS sources, (SELECT max(event_time) FROM message_events) AS updated_at
FROM message_events
WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
GROUP BY 1, 2, 3, 4, 5, 6

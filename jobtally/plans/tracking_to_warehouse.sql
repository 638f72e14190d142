SELECT grain(event_time), coalesce(company_id, 0) AS company_id, measures(custom_track),
    'Cassandra' AS sources, (SELECT max(event_time) FROM valid_events) AS updated_at
FROM valid_events LEFT JOIN job_companies USING (job_id)
WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
GROUP BY 1, 2, 3, 4, 5, 6, 7

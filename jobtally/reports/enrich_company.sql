SELECT grain(event_time), coalesce(company_id, 0) AS company_id, measures(custom_track)
FROM valid_events LEFT JOIN job_companies USING (job_id)
WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
GROUP BY ALL

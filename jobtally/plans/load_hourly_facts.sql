WITH taken AS (
    FROM decoded_messages WHERE job_id IS NOT NULL AND event_time > (FROM load_mark)
)
SELECT grain(event_time), coalesce(company_id, 0) AS company_id, measures(custom_track),
    'Cassandra' AS sources, (SELECT max(event_time) FROM taken) AS updated_at
FROM taken LEFT JOIN job_companies USING (job_id)
WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
GROUP BY 1, 2, 3, 4, 5, 6, 7

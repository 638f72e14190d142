SELECT id, job_id, dates, spend_hour, coalesce(f.company_id, 0) AS old_company_id, j.company_id
FROM hourly_facts f JOIN job_companies j USING (job_id)
WHERE j.company_id <> coalesce(f.company_id, 0)

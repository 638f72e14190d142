SELECT job_id, company_id FROM job_companies WHERE company_id IS NOT NULL

-- Each job's company, null if unreadable.
SELECT id AS job_id, read_id(company_id) AS company_id FROM jobs

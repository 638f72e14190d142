WITH ids AS (
    SELECT 'tracking' AS table_name, job_id, campaign_id, group_id, publisher_id FROM tracking
    UNION ALL BY NAME
    SELECT 'hourly_facts' AS table_name, job_id, campaign_id, group_id, publisher_id, company_id
    FROM hourly_facts
    UNION ALL BY NAME
    SELECT 'jobs' AS table_name, read_id(company_id) AS company_id,
        read_id(campaign_id) AS campaign_id, read_id(group_id) AS group_id
    FROM jobs
    UNION ALL BY NAME
    SELECT 'applications' AS table_name, read_id(job_id) AS job_id,
        read_id(publisher_id) AS publisher_id
    FROM applications
)
SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM ids UNPIVOT (missing_id FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
WHERE missing_id <> 0 AND CASE column_name
    WHEN 'job_id' THEN missing_id NOT IN (SELECT id FROM jobs)
    WHEN 'campaign_id' THEN missing_id NOT IN (SELECT id FROM campaigns)
    WHEN 'group_id' THEN missing_id NOT IN (SELECT id FROM job_groups)
    WHEN 'publisher_id' THEN missing_id NOT IN (SELECT id FROM publishers)
    WHEN 'company_id' THEN missing_id NOT IN (SELECT id FROM companies) END
GROUP BY ALL

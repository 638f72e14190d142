SELECT j.id AS job_id, title, coalesce(j.is_active = '1', false) AS active,
    read_id(j.company_id) AS company_id, companies.name AS company_name,
    read_id(j.campaign_id) AS campaign_id, campaign_name,
    read_id(j.group_id) AS group_id, job_groups.name AS group_name,
    read_amount(j.budget) AS budget,
    loose_time(j.start_date) AS starts_at, loose_time(j.end_date) AS ends_at
FROM jobs j
LEFT JOIN companies ON companies.id = read_id(j.company_id)
LEFT JOIN campaigns ON campaigns.id = read_id(j.campaign_id)
LEFT JOIN job_groups ON job_groups.id = read_id(j.group_id)

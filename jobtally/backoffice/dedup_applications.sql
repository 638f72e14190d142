WITH typed AS (
    SELECT id, read_id(a.job_id) AS job_id, loose_time(created_date) AS created_at,
        CASE WHEN read_id(a.job_id) IS NOT NULL AND email LIKE '%@%'
            THEN lower(trim(email, ' ')) ELSE id::VARCHAR END AS applicant
    FROM applications a
)
SELECT id AS application_id, job_id, created_at, count(*) OVER same AS submissions,
    min(created_at) OVER same AS first_created_at
FROM typed
WINDOW same AS (PARTITION BY job_id, applicant)
QUALIFY row_number() OVER (same ORDER BY created_at DESC NULLS LAST, id DESC) = 1

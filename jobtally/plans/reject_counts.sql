WITH judged AS (
    SELECT CASE
        WHEN NOT well_formed THEN 'bad_json'
        WHEN event_time IS NULL THEN 'bad_ts'
        WHEN job_id IS NULL THEN 'no_job'
        WHEN event_time <= (FROM load_mark) THEN 'late'
        WHEN custom_track IN ('click', 'conversion', 'qualified', 'unqualified') THEN 'ok'
        ELSE 'unknown_kind' END AS reason
    FROM decoded_messages
)
SELECT reason, count(*) AS messages FROM judged GROUP BY ALL

WITH judged AS (
    SELECT *, CASE
        WHEN NOT well_formed THEN 'bad_json'
        WHEN event_time IS NULL THEN 'bad_ts'
        WHEN job_id IS NULL THEN 'no_job'
        WHEN event_time <= (FROM load_mark) THEN 'late'
        WHEN custom_track IN ('click', 'conversion', 'qualified', 'unqualified') THEN NULL
        ELSE 'unknown_kind' END AS reason
    FROM decoded_messages
)
SELECT msg_partition, msg_offset, reason, msg_key, msg_value, count(*) AS copies
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL

WITH stages AS (
    SELECT 'publish' AS stage, TIMESTAMP '1998-01-01' AS mark, max(loose_time(ts)) AS source_latest,
        count(job_id) FILTER (loose_time(ts) > TIMESTAMP '1998-01-01') AS pending
    FROM tracking
    UNION ALL
    SELECT 'load', (FROM load_mark), max(event_time),
        count(job_id) FILTER (event_time > (FROM load_mark))
    FROM decoded_messages
)
SELECT *, pending > 0 AS should_run FROM stages

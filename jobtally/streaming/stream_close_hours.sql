-- Holds for any batching that follows each partition's order of arrival.
WITH counted AS (
    SELECT *, date_trunc('hour', event_time) AS begins,
        (SELECT min(latest) FROM (
            SELECT max(msg_time) AS latest FROM decoded_messages GROUP BY msg_partition
        )) AS clock
    FROM message_events
    WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
)
SELECT grain(event_time),
    CASE
        WHEN msg_time < begins - INTERVAL 2 HOUR OR msg_time >= begins + INTERVAL 3 HOUR
            THEN 'correction'
        WHEN clock >= begins + INTERVAL 3 HOUR THEN 'final'
        ELSE 'open' END AS status,
    coalesce(company_id, 0) AS company_id,
    measures(custom_track)
FROM counted LEFT JOIN job_companies USING (job_id)
GROUP BY ALL

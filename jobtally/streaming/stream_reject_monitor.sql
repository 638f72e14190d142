WITH counted AS (
    SELECT date_trunc('hour', msg_time) AS arrival_hour,
        CASE
            WHEN NOT well_formed THEN 'bad_json'
            WHEN event_time IS NULL THEN 'bad_ts'
            WHEN job_id IS NULL THEN 'no_job'
            WHEN event_time <= TIMESTAMP '1998-01-01' THEN 'too_old'
            WHEN custom_track IN ('click', 'conversion', 'qualified', 'unqualified') THEN 'ok'
            ELSE 'unknown_kind' END AS outcome,
        count(*) AS messages
    FROM decoded_messages
    GROUP BY ALL
)
SELECT *, messages / sum(messages) OVER (PARTITION BY arrival_hour) AS hour_share FROM counted

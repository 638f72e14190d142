WITH weekly AS (
    SELECT company_id, date_trunc('week', event_day)::DATE AS week_start, job_id,
        sum(conversion)::BIGINT AS conversions, sum(clicks)::BIGINT AS clicks,
        sum(spend_hour) AS spend
    FROM dated_facts
    GROUP BY ALL
)
SELECT weekly.company_id, week_start,
    row_number() OVER (
        PARTITION BY weekly.company_id, week_start ORDER BY conversions DESC, clicks DESC, job_id
    )::INT AS place,
    job_id, title, conversions, clicks, spend
FROM weekly LEFT JOIN jobs ON jobs.id = job_id
QUALIFY place <= 3

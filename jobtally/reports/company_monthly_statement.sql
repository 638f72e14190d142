WITH monthly AS (
    SELECT company_id, date_trunc('month', event_day)::DATE AS month_start, name AS company_name,
        count(DISTINCT job_id) AS jobs, sum(clicks)::BIGINT AS clicks,
        sum(conversion)::BIGINT AS conversions, sum(spend_hour) AS spend
    FROM dated_facts LEFT JOIN companies ON companies.id = company_id
    GROUP BY ALL
)
SELECT monthly.*, prior.spend AS previous_spend
FROM monthly LEFT JOIN monthly prior
    ON prior.company_id = monthly.company_id
    AND prior.month_start + INTERVAL 1 MONTH = monthly.month_start

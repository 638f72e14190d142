WITH repaired AS (
    SELECT grain(event_time), coalesce(company_id, 0) AS company_id, measures(custom_track),
        true AS rebuilt
    FROM valid_events LEFT JOIN job_companies USING (job_id)
    WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
        AND event_time::DATE BETWEEN '2024-02-26' AND '2024-03-03'
    GROUP BY 1, 2, 3, 4, 5, 6, 7
    UNION ALL BY NAME
    SELECT *, false AS rebuilt
    FROM dated_facts
    WHERE event_day NOT BETWEEN '2024-02-26' AND '2024-03-03'
)
SELECT dates, job_id, company_id, count(*) AS fact_rows,
    sum(clicks)::BIGINT AS clicks,
    sum(conversion)::BIGINT AS conversion,
    sum(qualified_application)::BIGINT AS qualified_application,
    sum(disqualified_application)::BIGINT AS disqualified_application,
    sum(spend_hour) AS spend_hour,
    rebuilt
FROM repaired
GROUP BY ALL

WITH taken AS (
    FROM message_events WHERE event_time > (FROM load_mark)
), both_sides AS (
    SELECT grain(event_time), coalesce(company_id, 0) AS company_id, measures(custom_track),
        (SELECT max(event_time) FROM taken) AS updated_at, true AS is_new
    FROM taken LEFT JOIN job_companies USING (job_id)
    WHERE custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
    GROUP BY 1, 2, 3, 4, 5, 6, 7
    UNION ALL BY NAME
    SELECT *, false AS is_new FROM dated_facts
)
SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
    last(company_id ORDER BY is_new, id) AS company_id,
    sum(clicks)::BIGINT AS clicks,
    sum(conversion)::BIGINT AS conversion,
    sum(qualified_application)::BIGINT AS qualified_application,
    sum(disqualified_application)::BIGINT AS disqualified_application,
    sum(spend_hour) AS spend_hour,
    coalesce(sum(spend_hour) / nullif(sum(clicks), 0), 0) AS bid_set,
    max(updated_at) AS updated_at,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END
        AS merge_action
FROM both_sides
GROUP BY ALL

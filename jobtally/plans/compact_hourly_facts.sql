SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
    last(company_id ORDER BY id) AS company_id,
    sum(clicks)::BIGINT AS clicks,
    sum(conversion)::BIGINT AS conversion,
    sum(qualified_application)::BIGINT AS qualified_application,
    sum(disqualified_application)::BIGINT AS disqualified_application,
    sum(spend_hour) AS spend_hour,
    coalesce(sum(spend_hour) / nullif(sum(clicks), 0), 0) AS bid_set,
    last(sources ORDER BY id) AS sources,
    max(updated_at) AS updated_at,
    count(*) AS merged_rows
FROM dated_facts
GROUP BY ALL

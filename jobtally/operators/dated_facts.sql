-- Facts with a real day and hour, with null ids and measures as 0.
SELECT id, dates, hours, sources,
    make_timestamp(epoch_us(updated_at)) AS updated_at,
    real_day(dates) AS event_day,
    real_day(dates) + to_hours(hours) AS hour_start,
    coalesce(job_id, 0) AS job_id,
    coalesce(company_id, 0) AS company_id,
    coalesce(campaign_id, 0) AS campaign_id,
    coalesce(group_id, 0) AS group_id,
    coalesce(publisher_id, 0) AS publisher_id,
    coalesce(clicks, 0)::BIGINT AS clicks,
    coalesce(conversion, 0)::BIGINT AS conversion,
    coalesce(qualified_application, 0)::BIGINT AS qualified_application,
    coalesce(disqualified_application, 0)::BIGINT AS disqualified_application,
    coalesce(spend_hour, 0) AS spend_hour
FROM hourly_facts
WHERE real_day(dates) IS NOT NULL AND hours BETWEEN 0 AND 23

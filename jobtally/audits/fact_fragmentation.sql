SELECT real_day(dates) AS event_day,
    count(*) AS fact_rows,
    count(DISTINCT (
        coalesce(job_id, 0), hours, coalesce(publisher_id, 0), coalesce(campaign_id, 0),
        coalesce(group_id, 0), CASE WHEN hours BETWEEN 0 AND 23 THEN NULL ELSE id END
    )) AS grains,
    fact_rows / grains AS rows_per_grain
FROM hourly_facts
WHERE event_day IS NOT NULL
GROUP BY 1

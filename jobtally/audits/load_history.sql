WITH written AS (
    SELECT *, CASE WHEN hours BETWEEN 0 AND 23 THEN real_day(dates) + to_hours(hours) END AS hour_start
    FROM hourly_facts
)
SELECT make_timestamp(epoch_us(updated_at)) AS updated_at,
    count(*) AS fact_rows,
    min(hour_start) AS first_hour,
    max(hour_start) AS last_hour,
    coalesce(sum(clicks), 0)::BIGINT AS clicks,
    coalesce(sum(conversion), 0)::BIGINT AS conversions,
    coalesce(sum(spend_hour), 0) AS spend,
    count(*) FILTER (hour_start > make_timestamp(epoch_us(updated_at))) AS rows_after_stamp,
    count(*) - count(hour_start) AS undated_rows
FROM written
GROUP BY 1

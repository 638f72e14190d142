WITH daily AS (
    SELECT job_id, event_day, sum(clicks)::BIGINT AS clicks, sum(conversion)::BIGINT AS conversions,
        sum(qualified_application)::BIGINT AS qualified,
        sum(disqualified_application)::BIGINT AS disqualified, sum(spend_hour) AS spend
    FROM dated_facts
    GROUP BY ALL
)
SELECT *, spend / nullif(clicks, 0) AS cost_per_click,
    conversions / nullif(clicks, 0) AS conversion_rate,
    spend / nullif(conversions, 0) AS cost_per_conversion,
    qualified / nullif(qualified + disqualified, 0) AS qualified_rate
FROM daily

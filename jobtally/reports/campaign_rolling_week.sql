WITH days AS (
    SELECT DISTINCT campaign_id, event_day FROM dated_facts
), spans AS (
    SELECT d.campaign_id, d.event_day,
        sum(clicks) FILTER (d.event_day - f.event_day < 7)::BIGINT AS clicks_7d,
        sum(conversion) FILTER (d.event_day - f.event_day < 7)::BIGINT AS conversions_7d,
        sum(spend_hour) FILTER (d.event_day - f.event_day < 7) AS spend_7d,
        coalesce(sum(spend_hour) FILTER (d.event_day - f.event_day >= 7), 0) AS previous_spend_7d
    FROM days d JOIN dated_facts f
        ON f.campaign_id = d.campaign_id AND d.event_day - f.event_day BETWEEN 0 AND 13
    GROUP BY ALL
)
SELECT *, spend_7d / nullif(conversions_7d, 0) AS cost_per_conversion_7d,
    spend_7d / nullif(previous_spend_7d, 0) AS spend_ratio
FROM spans
